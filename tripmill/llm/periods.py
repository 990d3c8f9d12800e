"""Periodic runs: stretches of words that repeat with a fixed period.

A run counts when it holds its period at least ``REPEATS`` times, so each of
its words occurs that often in it. Words that are rarer than that in their
segment of the text cut it into smaller segments, where more words are too
rare, until no segment changes. The segments that are left are scanned for the
lags at which windows of words return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.words import bound_batches, join_words, pieces, split_words

#: Words in a run at least, and how often it holds its period at least.
MIN_WORDS = 24
REPEATS = 3

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _segments(places: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Number the stretches of consecutive places that lay in one segment before."""
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) > 1) | (before[1:] != before[:-1])
    return np.cumsum(new) - 1


def frequent_places(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of words that a run can hold, found by splitting at the words that are too rare.

    ``words`` are codes below the number of words, ``owner`` the text of each.
    """
    done = [np.zeros(0, np.int64)]
    places, segment = np.arange(len(words)), owner
    while len(places):
        segment = _segments(places, segment)
        long = np.bincount(segment)[segment] >= MIN_WORDS
        places, segment = places[long], segment[long]
        _, which, counts = np.unique(segment * len(words) + words[places], return_inverse=True, return_counts=True)
        stays = counts[which] >= REPEATS
        splits = np.zeros(len(words), bool)
        splits[segment[~stays]] = True
        open_ = splits[segment]
        done.append(places[~open_])
        places, segment = places[open_ & stays], segment[open_ & stays]
    return np.sort(np.concatenate(done))


def periodic_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    Windows of 1, 2, 4... words are ranked so that equal ones have equal ranks.
    In a run, a window no shorter than the period p first returns after
    exactly p words. So a stretch of windows with equal lags is a run, and
    windows of w words show all periods above w / 2 and up to w.
    """
    places = frequent_places(words, owner)
    segment = _segments(places, owner[places])
    ends = np.zeros(len(words), np.int64)
    ends[places] = (np.flatnonzero(np.diff(segment, append=-1)) + 1)[segment] + places - np.arange(len(places))
    ranks, width, found = words.copy(), 1, [np.zeros((3, 0), np.int64)]
    while len(places):
        order = places[np.argsort(ranks[places], kind="stable")]
        returns = (ranks[order[1:]] == ranks[order[:-1]]) & (ends[order[1:]] == ends[order[:-1]])
        since, upto = order[:-1][returns], order[1:][returns]
        lags = np.zeros(len(words), np.int64)
        lags[since] = upto - since
        at = np.flatnonzero((lags > width // 2) & (lags <= width))
        first = np.flatnonzero(np.diff(_segments(at, lags[at]), prepend=-1))
        last = np.append(first[1:], len(at))[:len(first)] - 1
        start, period = at[first], lags[at[first]]
        length = at[last] - start + width + period
        runs = np.stack([start, length, period])
        found.append(runs[:, length >= np.maximum(MIN_WORDS, REPEATS * period)])
        # Windows of twice the width return only if both halves do.
        again = np.zeros(len(words), bool)
        again[since] = again[upto] = True
        places = np.flatnonzero(again)
        places = places[places + 2 * width <= ends[places]]
        places = places[again[places + width]]
        ranks[places] = np.unique(ranks[places] * len(words) + ranks[places + width], return_inverse=True)[1]
        width *= 2
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"))
            codes = np.unique(words.hashes, return_inverse=True)[1].astype(np.int64)
            start, length, period = periodic_runs(codes, words.owner())
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            text = np.searchsorted(words.first, start, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            ends = np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(ends), runs),
                join_words(words, np.cumsum(change[:-1]) == 0)], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find periodic runs of words and keep only the first period of each.

    Returns doc_id, n_words, runs (start, length and period in words, by start
    and then period) and collapsed, the kept words joined by single spaces. A
    run is as long as its smallest period allows; a word goes if it lies behind
    the first period of any run. NULL and empty texts have no words and no
    runs. Ids may be NULL or repeat; each row is judged alone.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_collapse, f"doc_id bigint, n_words bigint, runs {_RUNS}, collapsed string")
