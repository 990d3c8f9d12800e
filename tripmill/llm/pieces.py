"""SentencePiece encoding of distinct words, by merging or by Viterbi search.

A text is cut into marked words: a run of spaces and the characters up to the
next space. No piece of the vocabularies read here goes past such a word, so
the segmentation of a text is that of its words, and each distinct word of a
block of texts is segmented once.

The scores of a BPE model are merge ranks: from single characters on, the two
neighbours that form the piece with the highest score are joined, the leftmost
first, until no neighbours form a piece.

For a unigram model, the segmentation with the highest sum of piece scores is
chosen; among equals, the one whose last piece is longest. The words are sorted,
which lays them out as a trie, and are traversed depth first: the forward scores
of a prefix are computed once and used by all words that share it.

A space mark that stands in the text itself is encoded by its bytes, not as a
space, so that it is restored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.llm.words import bound_batches, text_bytes
from tripmill.llm.words import pieces as blocks

SPACE_MARK = "▁"
#: Bytes of text whose distinct words are sorted together.
BLOCK_BYTES = 1 << 20
#: Encoded words that a task remembers from one block to the next.
REMEMBERED = 300_000
#: Characters from which a word's merges are kept in a heap instead of a list.
LONG_WORD = 100

_MARKED_WORD = re.compile(" *[^ ]+| +")
_NO_PIECE = -1e300
_ENCODED = T.StructType().add("pieces", T.ArrayType(T.IntegerType())).add("restored", "boolean")


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model, with a plain space for its space mark."""

    pieces: dict[str, tuple[int, float]]
    bytes_ids: list[int]
    spelled: list[bytes]
    merging: bool  # a BPE model, not a unigram model
    unknown_score: float = field(default=0.0)

    def __post_init__(self) -> None:
        if self.merging:
            self.ranks = {piece: score for piece, (_, score) in self.pieces.items()}
            return
        #: Every ending of a piece; one that is a piece itself has its id and score.
        self.endings = {piece[k:]: () for piece in self.pieces for k in range(len(piece))} | self.pieces
        self.unknown_score = min((score for _, score in self.pieces.values()), default=0.0) - 10


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE or unigram model with byte fallback whose pieces hold spaces only in front."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model = SentencePieceProcessor(model_file=model_file)
    stored = ModelProto.FromString(model.serialized_model_proto())
    kind, special = stored.trainer_spec.model_type, (ModelProto.SentencePiece.USER_DEFINED, ModelProto.SentencePiece.UNUSED)
    if kind not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("the model is neither a BPE nor a unigram model")
    if kind == TrainerSpec.BPE and any(piece.type in special for piece in stored.pieces):
        raise ValueError("the BPE model has user-defined or unused pieces, which don't come from merging alone")
    pieces, bytes_ids, spelled = {}, [0] * 256, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            value = int(piece[3:5], 16)
            bytes_ids[value] = k
            spelled.append(bytes([value]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            spelled.append(b"")
        else:
            piece = piece.replace(SPACE_MARK, " ")
            if " " in piece.lstrip(" "):
                raise ValueError(f"piece {k} goes past the end of a word")
            pieces[piece] = (k, model.get_score(k))
            spelled.append(piece.encode())
    if not any(bytes_ids):
        raise ValueError("the model has no byte pieces, so it can't hold every text")
    return Vocabulary(pieces, bytes_ids, spelled, kind == TrainerSpec.BPE)


def _merge(word: str, ranks: dict[str, float]) -> list[str]:
    """Join neighbours, best rank first, until none form a piece."""
    if len(word) >= LONG_WORD:
        return _merge_long(word, ranks)
    rank, parts = ranks.get, list(word)
    joined = [rank(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
    while joined and (top := max(joined)) > _NO_PIECE:
        k = joined.index(top)
        parts[k] += parts.pop(k + 1)
        del joined[k]
        if k < len(joined):
            joined[k] = rank(parts[k] + parts[k + 1], _NO_PIECE)
        if k:
            joined[k - 1] = rank(parts[k - 1] + parts[k], _NO_PIECE)
    return parts


def _merge_long(word: str, ranks: dict[str, float]) -> list[str]:
    """The same in a time that hardly grows faster than the word."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the part that begins at each place; 0 if none does
    heap = [(-ranks[word[k:k + 2]], k, k + 2) for k in range(size - 1) if word[k:k + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue  # one of the two was joined to another part
        ends[start], ends[middle], before[end] = end, 0, start
        for a, b in ((before[start], end), (start, ends[end] if end < size else 0)):
            if a >= 0 and b and (found := ranks.get(word[a:b])) is not None:
                heappush(heap, (-found, a, b))
    return [word[start:end] for start, end in enumerate(ends) if end]


def encode_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Piece ids, as packed 32-bit integers, of each distinct word."""
    return (_merge_words if vocabulary.merging else _search_words)(words, vocabulary)


def _merge_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Segment each word by merging; characters that are no piece become bytes."""
    encoded, pieces = {}, vocabulary.pieces
    for word in words:
        ids = array("i")
        for part in _merge(word, vocabulary.ranks):
            if part in pieces:
                ids.append(pieces[part][0])
            else:
                ids.extend([vocabulary.bytes_ids[b] for b in part.encode()])
        encoded[word] = ids.tobytes()
    return encoded


def _search_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Segment each word by the highest sum of scores."""
    endings, unknown = vocabulary.endings, vocabulary.unknown_score
    best, back, ids = [0.0], [0], [-1]  # by length of the current prefix
    encoded, before = {}, ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], back[shared + 1:], ids[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            start = end - 1
            top, start_of, id_of = (-1e300 if endings.get(word[start]) else best[start] + unknown), start, -1
            while start >= 0:
                found = endings.get(word[start:end])
                if found is None:
                    break
                if found and (score := best[start] + found[1]) >= top:
                    top, start_of, id_of = score, start, found[0]
                start -= 1
            best.append(top)
            back.append(start_of)
            ids.append(id_of)
        path, end = [], len(word)
        while end:
            if ids[end] < 0:
                path += [vocabulary.bytes_ids[b] for b in reversed(word[end - 1].encode())]
            else:
                path.append(ids[end])
            end = back[end]
        encoded[word] = np.array(path[::-1], np.int32).tobytes()
        before = word
    return encoded


def encode_texts(texts: list[str], vocabulary: Vocabulary, known: dict[str, bytes], remembered: int = REMEMBERED) -> list[bytes]:
    """Packed piece ids of each text; ``known`` keeps words for later calls."""
    split = [_MARKED_WORD.findall(f" {text}") if text else [] for text in texts]
    fresh = set().union(*split).difference(known)
    if len(known) + len(fresh) > remembered:
        for word in list(islice(known, len(known) // 2)):  # the oldest
            if word not in fresh:
                del known[word]
        fresh = set().union(*split).difference(known)
    known.update(encode_words(list(fresh), vocabulary))
    return [b"".join(map(known.__getitem__, words)) for words in split]


def decode_pieces(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a sequence of piece ids; broken byte sequences become U+FFFD."""
    return b"".join(map(vocabulary.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function: the piece ids of a text, and whether they decode to it.

    NULL and empty texts have no pieces and count as restored.
    """

    known: dict[str, bytes] = {}

    @F.arrow_udf(_ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        packed, sizes, exact = bytearray(), [0], []
        _, offsets = text_bytes(texts)
        row = 0
        while row < len(texts):
            upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
            block = [text or "" for text in texts.slice(row, upto - row).to_pylist()]
            for text, ids in zip(block, encode_texts(block, vocabulary, known)):
                packed += ids
                sizes.append(len(ids) // 4)
                exact.append(decode_pieces(np.frombuffer(ids, np.int32), vocabulary) == text)
            row = upto
        ends = np.cumsum(sizes, dtype=np.int32)
        ids = pa.array(np.frombuffer(packed, np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, ids), pa.array(exact, pa.bool_())],
                                          ["pieces", "restored"])

    return encode


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, remembered: int = REMEMBERED) -> DataFrame:
    """Piece ids of a table of (doc_id, text): doc_id, pieces and restored.

    Gives what ``encoder`` gives, but hands results on in small blocks, which
    takes less memory. Each task remembers up to ``remembered`` encoded words.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for block in blocks(batch, "text"):
                texts = [text or "" for text in block.column("text").to_pylist()]
                packed = encode_texts(texts, vocabulary, known, remembered)
                exact = [decode_pieces(np.frombuffer(ids, np.int32), vocabulary) == text for text, ids in zip(texts, packed)]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), ids, pa.array(exact, pa.bool_())], ["doc_id", "pieces", "restored"])

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, pieces array<int>, restored boolean")


def decoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function: the text of an array of piece ids; NULL for NULL."""

    @F.arrow_udf(T.StringType())
    def decode(pieces: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else decode_pieces(np.array(ids, np.int64), vocabulary)
                         for ids in pieces.to_pylist()], pa.string())

    return decode
