"""Passages that occur more than once in a corpus, found with FM-indexes.

Documents are handled in blocks. A block asks about each of its different
anchors and passages once, however many of its documents have them, and marks
the places itself. So a passage that stands in a third of all documents costs
the task that looks it up one row for each block.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.fm_index import FMIndex, repeated_windows
from tripmill.llm.words import Words, join_words, pieces, sequence_hashes, split_words

#: Bytes of text in a block of documents.
BLOCK_BYTES = 8 << 20
#: Words in a window that counts as repeated.
WINDOW = 35
#: Words in an anchor, the sequence by which a window finds its shard.
ANCHOR = 20
#: Anchors that occur more often don't keep their windows in one shard.
COMMON = 2000
#: Windows indexed as one range.
RANGE = 64

_U = np.uint64
_NEVER = _U((1 << 64) - 1)
_ASKED = "bucket int, block int, anchors binary, times binary"
_PASSAGES = "shard int, block int, words binary, sizes binary, again binary"
#: Answers to a block: anchors that occur again, or from a shard the repeated parts of its ranges.
_TOLD = "block int, shard int, anchors binary, common binary, ranges binary, starts binary, ends binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _window_anchors(hashes: np.ndarray, owner: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and all anchors' hashes by position.

    A window's anchor is the word sequence in it with the least hash, so equal
    windows have equal anchors. Windows that leave their text have ``_NEVER``.
    """
    grams = sequence_hashes(hashes, anchor)
    least = _least(grams, window - anchor + 1)[:max(len(hashes) - window + 1, 0)]
    inside = owner[:len(least)] == owner[window - 1:]
    return np.where(inside, least, _NEVER), grams


def _split(table: pa.Table) -> list[Words]:
    """The words of a block's texts, piece by piece."""
    return [split_words(piece.column("text")) for batch in table.to_batches() for piece in pieces(batch, "text")]


def _joined(parts: list, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(part for part in parts if part), kind)


def _ask(window: int, anchor: int, buckets: int) -> Callable:
    """How often a block has each of its anchors, for the bucket that adds them up."""

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        chosen = [np.zeros(0, _U)]
        for words in _split(table):
            if len(words.hashes) < window:
                continue
            least, grams = _window_anchors(words.hashes, words.owner(), window, anchor)
            # A sequence is an anchor if some window around it has it as its least.
            width = window - anchor + 1
            flipped = np.concatenate((np.full(width - 1, _NEVER), np.where(least == _NEVER, _NEVER, ~least), np.full(width - 1, _NEVER)))
            chosen.append(grams[~_least(flipped, width)[:len(grams)] == grams])
        anchors, times = np.unique(np.concatenate(chosen), return_counts=True)
        bucket = (anchors % _U(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        anchors, times = anchors[order], times[order].astype(np.int32)
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return pa.table([
            pa.array([k for k, _, _ in parts], pa.int32()), pa.array([key[0].as_py()] * len(parts), pa.int32()),
            pa.array([anchors[a:b].tobytes() for _, a, b in parts], pa.binary()),
            pa.array([times[a:b].tobytes() for _, a, b in parts], pa.binary())], ["bucket", "block", "anchors", "times"])

    return ask


def _told(blocks: pa.ChunkedArray, shards: pa.ChunkedArray, **columns: list[bytes]) -> pa.Table:
    names = ["anchors", "common", "ranges", "starts", "ends"]
    return pa.table([blocks, shards, *(pa.array(columns.get(name, [None] * len(blocks)), pa.binary()) for name in names)], ["block", "shard", *names])


def _repeated_anchors(common: int) -> Callable:
    """For each block, which of its anchors occur again in the corpus, and which more than ``common`` times."""

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(part, _U) for part in table.column("anchors").to_pylist()]
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        times = np.bincount(which, _joined(table.column("times").to_pylist(), np.int32))[which]
        times = np.split(times, np.cumsum([len(part) for part in asked])[:-1])
        return _told(table.column("block"), table.column("bucket"), anchors=[part[n > 1].tobytes() for part, n in zip(asked, times)],
                     common=[part[n > common].tobytes() for part, n in zip(asked, times)])

    return answer


def _ranges(block: list[Words], answers: pa.Table, window: int, anchor: int, buckets: int) -> list[tuple[tuple[int, bytes], list[tuple[int, int]]]]:
    """A block's different ranges of windows with repeated anchors, in order, each with its shard and places.

    A place is the number of the text and the word in it. All windows with the
    same words belong to the same shard.
    """
    again, common = (_joined(answers.column(name).to_pylist(), _U) for name in ("anchors", "common"))
    found: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
    texts = 0
    for words in block:
        if len(words.hashes) >= window:
            owner = words.owner()
            key, _ = _window_anchors(words.hashes, owner, window, anchor)
            at = np.flatnonzero(np.isin(key, again) & (key != _NEVER))
            if len(common):  # windows around a common anchor go to shards by all their words
                key = np.where(np.isin(key, common), sequence_hashes(words.hashes, window), key)
            new = np.append(True, (np.diff(at) > 1) | (key[at[1:]] != key[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]]))[:len(at)]
            begins = np.flatnonzero(new)
            begins = np.concatenate([np.arange(a, b, RANGE) for a, b in zip(begins, np.append(begins[1:], len(at)))] or [begins])
            ends = np.append(begins[1:], len(at)) - 1
            codes = words.hashes.astype(np.uint32)
            for start, last, shard in zip(at[begins].tolist(), at[ends].tolist(), (key[at[begins]] % _U(buckets)).tolist()):
                text = int(owner[start])
                found.setdefault((shard, codes[start:last + window].tobytes()), []).append((texts + text, start - int(words.first[text])))
        texts += len(words.first) - 1
    return sorted(found.items())


def _send(window: int, anchor: int, buckets: int) -> Callable:
    """A block's ranges, once each, for the shards that have all windows like theirs."""

    def send(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        ranges = _ranges(_split(table), answers, window, anchor, buckets)
        rows = []
        for shard, part in groupby(ranges, lambda held: held[0][0]):
            part = list(part)
            rows.append((shard, key[0].as_py(), b"".join(words for (_, words), _ in part), np.array([len(words) for (_, words), _ in part], np.int32).tobytes(),
                         np.array([len(places) > 1 for _, places in part]).tobytes()))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], ["shard", "block", "words", "sizes", "again"])

    return send


def _search(window: int) -> Callable:
    """Search a shard's ranges in their own index; tell each block where repeated windows lie in its ranges."""

    def search(table: pa.Table) -> pa.Table:
        held: dict[bytes, int] = {}
        asked, repeated = [], []
        for words, sizes, again in zip(*(table.column(name).to_pylist() for name in ("words", "sizes", "again"))):
            ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
            known = len(held)
            mine = np.array([held.setdefault(words[a:b], len(held)) for a, b in zip([0, *ends], ends)])
            asked.append(mine)
            repeated.append(mine[(mine < known) | np.frombuffer(again, bool)])
        sizes = np.array([len(words) // 4 for words in held])
        # A word that ends each range keeps sequences from running on into the next.
        text = np.frombuffer(b"".join(words + b"\0\0\0\0" for words in held), np.uint32)
        starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        index = FMIndex(text, window + RANGE)
        again = np.zeros(len(text) + 1, bool)
        again[repeated_windows(index, index.symbols(text), starts, starts + sizes, window)] = True
        for k in np.unique(np.concatenate(repeated)).tolist():
            again[starts[k]:starts[k] + sizes[k] - window + 1] = True
        edges = np.flatnonzero(np.diff(again, prepend=False))
        owner = np.searchsorted(starts, edges[::2], "right") - 1
        begin, end = edges[::2] - starts[owner], edges[1::2] - starts[owner] + window - 1
        first = np.searchsorted(owner, np.arange(len(held) + 1))
        told = []
        for mine in asked:
            counts = first[mine + 1] - first[mine]
            span = np.repeat(first[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            told.append([part.astype(np.int32).tobytes() for part in (np.repeat(np.arange(len(mine)), counts), begin[span], end[span])])
        ranges, begins, ends = zip(*told)
        return _told(table.column("block"), table.column("shard"), ranges=list(ranges), starts=list(begins), ends=list(ends))

    return search


def _covers(ranges: list, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The repeated parts of a block's texts: text, first word and end, in the order of texts."""
    shards = np.array([shard for (shard, _), _ in ranges], np.int64)
    sizes = np.array([len(places) for _, places in ranges], np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    places = np.array([place for _, held in ranges for place in held], np.int64).reshape(-1, 2)
    covers = [np.zeros((0, 3), np.int64)]
    for shard, *parts in zip(*(answers.column(name).to_pylist() for name in ("shard", "ranges", "starts", "ends"))):
        which, begin, end = (np.frombuffer(part, np.int32).astype(np.int64) for part in parts)
        which = which + np.searchsorted(shards, shard)
        counts = sizes[which]
        place = places[np.repeat(first[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        covers.append(np.stack((place[:, 0], place[:, 1] + np.repeat(begin, counts), place[:, 1] + np.repeat(end, counts)), 1))
    every = np.concatenate(covers)
    return tuple(every[np.argsort(every[:, 0], kind="stable")].T)


def _without(window: int, anchor: int, buckets: int) -> Callable:
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _split(table)
        found = answers.column("ranges").is_valid()
        text, since, upto = _covers(_ranges(block, answers, window, anchor, buckets), answers.filter(found))
        done, kept_texts, counts, removed = 0, [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for words in block:
            a, b = np.searchsorted(text, [done, done + len(words.first) - 1])
            begins = words.first[text[a:b] - done]
            change = np.bincount(begins + since[a:b], minlength=len(words.starts) + 1) - np.bincount(begins + upto[a:b], minlength=len(words.starts) + 1)
            kept = np.cumsum(change[:-1]) == 0
            kept_texts.append(join_words(words, kept))
            counts.append(words.counts())
            removed.append(np.diff(np.concatenate(([0], np.cumsum(~kept)))[words.first]))
            done += len(words.first) - 1
        return pa.table([table.column("doc_id"), pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed)), pa.chunked_array(kept_texts, pa.string())],
                        ["doc_id", "n_words", "n_removed", "kept"])

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the words in windows that occur more than once.

    A window is ``window`` consecutive words of one text, kept as written;
    every copy of a repeated window is removed. Returns doc_id, n_words,
    n_removed and the kept words joined by single spaces. NULL and empty texts
    have no words. Ids may be NULL or repeat.

    Each window has an anchor inside it that depends on its words alone.
    Windows whose anchor occurs only once are unique. The others go to a shard
    by their anchor. Each shard builds an FM-index of its different word
    ranges and searches them in it backwards.
    """
    buckets, anchor = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(anchor, window)
    doc_id, text = F.col(id_column).cast("long"), F.col(text_column)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    number = F.pmod(F.xxhash64(doc_id, text), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    blocks = docs.select(number.alias("block"), doc_id.alias("doc_id"), text.alias("text")).groupBy("block")
    anchors = blocks.applyInArrow(_ask(window, anchor, buckets), _ASKED).groupBy("bucket").applyInArrow(_repeated_anchors(COMMON), _TOLD)
    passages = blocks.cogroup(anchors.groupBy("block")).applyInArrow(_send(window, anchor, buckets), _PASSAGES)
    answers = anchors.unionAll(passages.groupBy("shard").applyInArrow(_search(window), _TOLD))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        _without(window, anchor, buckets), "doc_id long, n_words long, n_removed long, kept string")
