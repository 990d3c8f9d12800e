"""Cross-entropy difference between a target and a background language model.

Both models are bigram models over the same vocabulary, the words that occur at
least twice in the corpus, with the same smoothing. The background model counts
all documents, the target model those marked as wanted. A document scores low
when its words are likelier under the target model than in the corpus at large.

Counts are looked up without any task holding a whole model. Each block of
documents sends its distinct n-grams, split into buckets by hash; a bucket adds
up all blocks' counts and answers each of them; the block then scores its
documents with the answers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.words import mix, pieces, split_words

#: Bytes of text in a block of documents.
BLOCK_BYTES = 8 << 20
#: Times that a word must occur to be in the vocabulary.
MIN_COUNT = 2
#: Weight of the single-word model in the smoothing of word pairs.
PRIOR = 5.0

_U = np.uint64
_START = _U(0x5851F42D4C957F2D)
_ASKED = "bucket int, block int, grams binary, counts binary, wanted binary"
_TOLD = "block int, bucket int, counts binary, wanted binary, totals array<long>"


#: Bits that tell the n-grams of a bucket apart.
_KEPT = _U((1 << 40) - 1)


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, all first bytes first; small numbers then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T.tobytes()


def _unpack(parts: list[bytes], width: int) -> np.ndarray:
    values = np.zeros((sum(map(len, parts)) // width, 8), np.uint8)
    row = 0
    for part in parts:
        count = len(part) // width
        values[row:row + count, :width] = np.frombuffer(part, np.uint8).reshape(width, count).T
        row += count
    return values.view(np.int64)[:, 0]


class _Block:
    """The documents of a block and their distinct n-grams in the order of buckets."""

    def __init__(self, table: pa.Table, buckets: int) -> None:
        marks = np.array(table.column("wanted").to_pylist(), bool)
        targets = {doc_id for doc_id, mark in zip(table.column("doc_id").to_pylist(), marks) if mark}
        self.rows = table.filter(pa.array(~marks))
        hashes, counts = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        for batch in self.rows.to_batches():
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"), fold=True)
                hashes.append(words.hashes)
                counts.append(words.counts())
        self.n_words = np.concatenate(counts)
        self.first = np.concatenate(([0], np.cumsum(self.n_words)))
        target = np.array([doc_id in targets for doc_id in self.rows.column("doc_id").to_pylist()], bool)
        self.wanted = np.repeat(target, self.n_words)
        single = np.concatenate(hashes) & ~_U(1)
        before = np.concatenate((single[:0], [_START], single[:-1]))[:len(single)]
        begins = self.first[:-1][self.n_words > 0]
        before[begins] = _START
        pairs = mix(before * _U(0xA0761D6478BD642F) + single) | _U(1)
        # The number of texts that begin is looked up like that of a pair.
        starts = np.full(len(begins), _START | _U(1))
        grams, which, self.counts = np.unique(np.concatenate((single, pairs, starts)), return_inverse=True, return_counts=True)
        bucket = (grams >> _U(40)) % _U(buckets)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.grams, self.counts = grams[order], self.counts[order]
        self.single, self.pairs, self.starts = np.split(place[which], [len(single), 2 * len(single)])
        self.target_counts = np.bincount(place[which], np.concatenate((self.wanted, self.wanted, self.wanted[begins])), len(grams))
        self.ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=_U)).tolist()
        self.begins = begins


def _ask(buckets: int) -> Callable:
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table, buckets)
        parts = list(zip(block.ends, block.ends[1:]))
        columns = [(block.grams & _KEPT, 5), (block.counts.astype(np.int64), 4), (block.target_counts.astype(np.int64), 4)]
        return pa.table([pa.array(range(buckets), pa.int32()), pa.array([key[0].as_py()] * buckets, pa.int32()),
                         *(pa.array([_pack(column[a:b], width) for a, b in parts], pa.binary()) for column, width in columns)],
                        ["bucket", "block", "grams", "counts", "wanted"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts of each block's n-grams, and the bucket's share of the totals."""
    grams, counts, wanted = (_unpack(table.column(name).to_pylist(), width) for name, width in (("grams", 5), ("counts", 4), ("wanted", 4)))
    ends = np.cumsum([0] + [len(part) // 5 for part in table.column("grams").to_pylist()]).tolist()
    distinct, which = np.unique(grams, return_inverse=True)
    total, target = (np.bincount(which, part, len(distinct)).astype(np.int64) for part in (counts, wanted))
    single = distinct & 1 == 0
    known = single & (total >= MIN_COUNT)
    rare = single & ~known
    totals = [int(part.sum()) for part in (known, total[single], target[single], total[rare], target[rare])]
    spread = [part[which] for part in (total, target)]
    return pa.table([table.column("block"), table.column("bucket"),
                     *(pa.array([_pack(part[a:b], 6) for a, b in zip(ends, ends[1:])], pa.binary()) for part in spread),
                     pa.array([totals] * table.num_rows, pa.list_(pa.int64()))], ["block", "bucket", "counts", "wanted", "totals"])


def _loss(words: np.ndarray, before: np.ndarray, pairs: np.ndarray, size: float, vocabulary: float) -> np.ndarray:
    """Negative log chance of each word, from its count, its predecessor's and the pair's."""
    single = (words + 1) / (size + vocabulary)
    return -np.log((pairs + PRIOR * single) / (np.maximum(before, pairs) + PRIOR))


def _score(buckets: int) -> Callable:
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, buckets)
        answers = answers.sort_by("bucket")
        total, target = (_unpack(answers.column(name).to_pylist(), 6) for name in ("counts", "wanted"))
        vocabulary, size, target_size, rare, target_rare = np.array(answers.column("totals").to_pylist()).sum(0).tolist()
        unknown = total[block.single] < MIN_COUNT
        losses = []
        # A word is judged by the counts of all others: it is taken out itself.
        for counts, all_words, rare_words, own in ((target, target_size, target_rare, block.wanted.astype(int)), (total, size, rare, 1)):
            words = np.where(unknown, rare_words, counts[block.single])
            before = np.concatenate((words[:0], [0], words[:-1]))[:len(words)]
            before[block.begins] = counts[block.starts]
            losses.append(_loss(words - own, np.maximum(before - own, 0), counts[block.pairs] - own, all_words, vocabulary + 1))
        means = [np.diff(np.concatenate(([0], np.cumsum(loss)))[block.first]) / np.maximum(block.n_words, 1) for loss in losses]
        return pa.table([block.rows.column("doc_id"), pa.array(block.n_words), *map(pa.array, means), pa.array(means[0] - means[1])],
                        ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return score


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Mean losses of each document's words: doc_id, n_words, target_loss,
    background_loss and their difference, score.

    ``wanted`` has the ids of the documents that the target model learns from.
    Words are runs of characters other than white space, with A to Z in lower
    case. Texts without words, and NULL, score 0. Every row gets a score;
    without wanted documents the target model is the same for all words. All
    rows that share a wanted id are wanted; a row without an id never is.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    # Rows without an id are spread by their text.
    number = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(size // BLOCK_BYTES + 1)).cast("int").alias("block")
    marks = wanted.select(F.col(id_column).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("wanted")).where("doc_id IS NOT NULL")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.lit(False).alias("wanted"))
    blocks = rows.unionAll(marks).select(number, "doc_id", "text", "wanted").groupBy("block")
    answers = blocks.applyInArrow(_ask(buckets), _ASKED).groupBy("bucket").applyInArrow(_answer, _TOLD)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        _score(buckets), "doc_id long, n_words long, target_loss double, background_loss double, score double")
