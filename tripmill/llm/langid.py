"""Language of each word and text, by a linear-chain conditional random field.

Each word scores the languages by the character n-grams inside it, its first
and last characters and the word itself (a learned lexicon); learned
transitions tie it to its neighbours. The forward-backward algorithm gives each
word's chances under all labellings of the text, so texts that switch between
languages are labelled word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.llm.words import FOLDED, Words, bound_batches, pieces, split_words, text_bytes

#: The label of texts without letters.
UNDETERMINED = "und"
#: Labelled texts of each language to learn from, and the longest used for that.
SAMPLE_TEXTS = 100
SAMPLE_CHARS = 20_000
#: Hashed features; the last one is empty.
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
#: Words in half a training sequence, and training steps.
HALF, STEPS = 12, 20
#: Bytes of text labelled together.
BLOCK_BYTES = 2 << 20

_LETTERS = np.zeros(256, bool)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True
_U = np.uint64
_LABEL = T.StructType().add("lang", "string").add("score", "double")


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # (FEATURES + 1, languages)
    moves: np.ndarray  # transition scores from row to column
    seen: np.ndarray  # whether the training texts hold each hashed run of three letters


def _slots(codes: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of hashed codes; each kind of feature scatters them anew."""
    return ((codes + _U(kind)) * _U(0x9E3779B97F4A7C15)) >> _U(64 - FEATURE_BITS)


def _features(words: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature numbers: those that begin at each byte, and those of each word.

    Where a feature would leave its word or the word is too short for it, the
    empty feature stands.
    """
    size, lengths = len(words.data), words.ends - words.starts
    codes = FOLDED[words.data].astype(np.uint64)
    outside = np.ones(size + 4, bool)
    outside[:size] = ~_LETTERS[words.data]
    at_bytes, at_words = [], [_slots(words.hashes, 0)]
    grams = codes + _U(1)
    for length in (1, 2, 3):
        if length > 1:
            grams = grams[:-1] * _U(0x100000001B3) + codes[length - 1:]
            outside[:size] |= outside[length - 1:size + length - 1]
            found = np.full(size, FEATURES, np.uint64)
            found[:len(grams)] = _slots(grams, 1)
            found[outside[:size]] = FEATURES
            at_bytes.append(found)
        for place, kind in ((words.starts, 2), (words.ends - length, 3)):
            found = np.full(len(lengths), FEATURES, np.uint64)
            whole = lengths >= length
            found[whole] = _slots(grams[place[whole]], kind)
            at_words.append(found)
    return at_bytes, at_words


def _word_scores(features: tuple[list[np.ndarray], list[np.ndarray]], starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each language for each word."""
    if not len(starts):
        return np.zeros((0, weights.shape[1]), np.float32)
    total = sum(np.take(weights, found.view(np.int64), 0) for found in features[0])
    return np.add.reduceat(total, starts) + sum(np.take(weights, found.view(np.int64), 0) for found in features[1])


def _shares(values: np.ndarray) -> np.ndarray:
    return values / values.sum(-1, keepdims=True)


def _chances(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(-1, keepdims=True))


def _letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three letters, and the text of each."""
    data, offsets = text_bytes(texts)
    letter, codes = _LETTERS[data], FOLDED[data].astype(np.uint64)
    at = np.flatnonzero(letter[:-2] & letter[1:-1] & letter[2:])
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + 3 <= offsets[text + 1]
    at, text = at[whole], text[whole]
    return _slots(codes[at] << _U(16) | codes[at + 1] << _U(8) | codes[at + 2], 4), text


def train(texts: list[str], labels: list[str]) -> Model:
    """Fit the field to labelled texts by maximum likelihood.

    Training sequences join two runs of words. In half of them the runs have
    different languages, from which the field learns to follow switches.
    """
    languages = sorted(set(labels))
    count = len(languages)
    words = split_words(pa.array(texts, pa.string()), _LETTERS, fold=True)
    starts = np.concatenate([np.arange(a, b - HALF + 1, HALF) for a, b in zip(words.first, words.first[1:])] or [[]]).astype(int)
    weights, moves = np.zeros((FEATURES + 1, count), np.float32), np.zeros((count, count), np.float32)
    seen_runs = np.zeros(FEATURES, bool)
    seen_runs[_letter_runs(pa.array(texts, pa.string()))[0]] = True
    if count < 2 or len(starts) < 2:
        return Model(languages, weights, moves, seen_runs)
    language = np.array([languages.index(label) for label in labels])[words.owner()[starts]]
    rng = np.random.default_rng(7)
    order = rng.permutation(len(starts))
    order = order[np.argsort(language[order], kind="stable")]  # neighbours share a language
    mixed = rng.random(len(order)) < 0.5
    order[mixed] = rng.permutation(order[mixed])
    order = order[:len(order) // 2 * 2].reshape(-1, 2)
    order = order[rng.permutation(len(order))]
    chain = (starts[order][:, :, None] + np.arange(HALF)).reshape(len(order), -1)
    truth = np.eye(count, dtype=np.float32)[np.repeat(language[order], HALF, axis=1)]
    length = chain.shape[1]
    seen = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])

    number = np.full(len(words.data), -1)
    number[words.starts] = np.arange(len(words.starts))
    number = np.maximum.accumulate(number)  # the word at or before each byte
    features = _features(words)
    feature = np.concatenate([*features[0], *features[1]]).view(np.int64)
    word = np.concatenate([number] * len(features[0]) + [np.arange(len(words.starts))] * len(features[1]))
    step_w, step_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(STEPS):
        emitted = _chances(_word_scores(features, words.starts, weights)[chain])
        jump = np.exp(moves)
        ahead, behind = np.empty_like(emitted), np.ones_like(emitted)
        ahead[:, 0] = _shares(emitted[:, 0])
        for t in range(1, length):
            ahead[:, t] = _shares(ahead[:, t - 1] @ jump * emitted[:, t])
        for t in range(length - 2, -1, -1):
            behind[:, t] = _shares((behind[:, t + 1] * emitted[:, t + 1]) @ jump.T)
        pull = np.zeros((len(words.starts), count), np.float32)
        pull[chain] = truth - _shares(ahead * behind)
        pairs = ahead[:, :-1, :, None] * jump * (emitted * behind)[:, 1:, None, :]
        expected = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
        slope = np.stack([np.bincount(feature, pull[word, k], FEATURES + 1) for k in range(count)], 1) - 0.1 * weights
        slope[FEATURES] = 0
        step_w += slope ** 2
        weights += (0.3 * slope / np.sqrt(step_w)).astype(np.float32)
        slope = seen - expected - moves
        step_m += slope ** 2
        moves += 0.3 * slope / np.sqrt(step_m)
    return Model(languages, weights, moves, seen_runs)


def word_chances(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """First word of each text, and each word's chances of being in each language."""
    _, offsets = text_bytes(texts)
    scores, counts, row = [np.zeros((0, len(model.languages)), np.float32)], [np.zeros(0, int)], 0
    while row < len(texts):  # scores need several numbers for each byte
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (1 << 19), "right")) - 1)
        words = split_words(texts.slice(row, upto - row), _LETTERS, fold=True)
        scores.append(_word_scores(_features(words), words.starts, model.weights))
        counts.append(words.counts())
        row = upto
    emitted, count = _chances(np.concatenate(scores)), np.concatenate(counts)
    first = np.concatenate(([0], np.cumsum(count)))
    jump, order = np.exp(model.moves), np.argsort(-count, kind="stable")
    begin, rest = first[:-1][order], count[order]
    active = np.searchsorted(-rest, -np.arange(1, rest.max(initial=0) + 1), "right")  # texts that long
    ahead = emitted.copy()
    for t, n in enumerate(active):
        at = begin[:n] + t
        ahead[at] = _shares(ahead[at] if t == 0 else ahead[at - 1] @ jump * emitted[at])
    behind = np.ones((len(order), len(model.languages)), np.float32)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        ahead[at] = _shares(ahead[at] * behind[:n])
        behind[:n] = _shares((behind[:n] * emitted[at]) @ jump.T)
    return first, ahead


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


def identify(texts: pa.Array, model: Model) -> pa.Array:
    """Language and score of each text; the score is its words' mean chance.

    Texts of similar length are labelled together, which takes the fewest array
    passes and lets blocks be small.
    """
    _, offsets = text_bytes(texts)
    order = np.argsort(np.diff(offsets), kind="stable")
    sizes = np.cumsum(np.diff(offsets)[order])
    best, score, row = np.full(len(texts), -1), np.zeros(len(texts)), 0
    while row < len(texts) and model.languages:
        upto = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + BLOCK_BYTES, "right")))
        rows = order[row:upto]
        block = texts.take(pa.array(rows))
        first, chances = word_chances(block, model)
        sums = np.zeros((len(rows), len(model.languages)))
        some = np.flatnonzero(np.diff(first))
        if len(some):
            sums[some] = np.add.reduceat(chances, first[some], dtype=float)
        means = sums / np.maximum(np.diff(first), 1)[:, None]
        letters = np.array([has_letter(text) for text in block.to_pylist()])
        best[rows] = np.where(letters, means.argmax(1), -1)
        score[rows] = np.where(letters, means.max(1).clip(0, 1), 0.0)
        row = upto
    names = [*model.languages, UNDETERMINED]
    return pa.StructArray.from_arrays([pa.array([names[k] for k in best], pa.string()), pa.array(score)], ["lang", "score"])


def familiarity_of(model: Model) -> Callable[[Column], Column]:
    """A column function: the share of a text's runs of three letters that occur in the training texts.

    Unlike the chances of the languages, it is low for text in another one.
    Texts without such a run count as familiar.
    """

    @F.arrow_udf("double")
    def familiarity(texts: pa.Array) -> pa.Array:
        shares = [np.zeros(0)]
        for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            runs, text = _letter_runs(piece.column("text"))
            known, every = (np.bincount(part, minlength=piece.num_rows) for part in (text[model.seen[runs]], text))
            shares.append(np.where(every, known / np.maximum(every, 1), 1.0))
        return pa.array(np.concatenate(shares))

    return familiarity


def learn_languages(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                    texts_each: int = SAMPLE_TEXTS) -> Model:
    """Fit a model to ``texts_each`` distinct texts of each label, or all if there are fewer.

    They are those with the least hashes, among texts of up to ``SAMPLE_CHARS``
    characters. Rows without a text or label are left out.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).where(
        (F.length("text") <= SAMPLE_CHARS) & F.col("label").isNotNull()).withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    least = rows.select("label", "hash").distinct().withColumn("place", place).where(F.col("place") <= texts_each)
    last = {row["label"]: row["last"] for row in least.groupBy("label").agg(F.max("hash").alias("last")).collect()}
    if not last:
        return train([], [])
    upto = F.create_map(*(part for label, value in last.items() for part in (F.lit(label), F.lit(value).cast("long"))))
    drawn = rows.where(F.col("hash") <= upto[F.col("label")]).groupBy("label", "hash").agg(F.min("text").alias("text"))
    sample = sorted((row["text"], row["label"]) for row in drawn.collect())
    return train([text for text, _ in sample], [label for _, label in sample])


def language_of(model: Model) -> Callable[[Column], Column]:
    """A column function: the language and score of a text.

    NULL texts and texts without a letter are ``UNDETERMINED`` with score 0.
    """

    @F.arrow_udf(_LABEL)
    def label(texts: pa.Array) -> pa.Array:
        return identify(texts, model)

    return label
