"""Stretches of text that repeat the same words over and over, and texts without the repeats."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import in_chunks

# Transforms are exact in the integers modulo this prime, which has roots of unity for every length up to 2**27.
PRIME, ROOT = 15 * 2**27 + 1, 31
_P = np.uint64(PRIME)
FIRST_BLOCK = 8
REPEATS = 3
CELLS = 1 << 16


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    product = a * b
    return product - product // _P * _P


def _less(a: np.ndarray) -> np.ndarray:
    """Bring values below twice the prime under it; smaller ones wrap around and lose the comparison."""
    return np.minimum(a, a - _P)


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, as a column."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, dtype=np.uint64)
    filled = 1
    while filled < half:
        powers[filled : 2 * filled] = _times(powers[:filled], np.uint64(pow(root, filled, PRIME)))
        filled *= 2
    return powers[:, None]


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column, in place; the frequencies end in bit-reversed order."""
    size, columns = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(size // (2 * half), 2, half, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        difference = low + (_P - high)
        low += high
        np.minimum(low, low - _P, out=low)
        high[...] = _times(difference, _roots(half, False))
        half //= 2
    return x


def _invert(x: np.ndarray) -> np.ndarray:
    """Undo ``_transform``, in place."""
    size, columns = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(size // (2 * half), 2, half, columns)
        low, high = pairs[:, 0], _times(pairs[:, 1], _roots(half, True))
        pairs[:, 1] = _less(low + (_P - high))
        low += high
        np.minimum(low, low - _P, out=low)
        half *= 2
    return x


@cache
def _negated(size: int) -> np.ndarray:
    """For each place of a transform in bit-reversed order, the place of the frequency of opposite sign."""
    frequency = np.zeros(1, dtype=np.int64)
    while len(frequency) < size:
        frequency = np.concatenate([2 * frequency, 2 * frequency + 1])
    return frequency[-frequency % size]


def _recurrences(values: np.ndarray, squares: np.ndarray, at: np.ndarray, block: int, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks recur that start in the block ``ahead`` of them or behind it: pairs of a start and a distance.

    The blocks start ``at`` these places, those of one text side by side. The squared differences between a block and every
    place of its window come from one convolution, and a sum of zero means no mismatch. A window is two blocks, so its transform is
    put together from theirs. Sums are taken modulo the prime, which makes a chance zero possible; callers compare the words.
    """
    size = 2 * block
    distances = np.arange(ahead * block, (ahead + 1) * block)
    starts, found = [], []
    width = max(4, CELLS // size)
    for first in range(0, len(at), width):
        some = at[first : first + width]
        blocks = np.zeros((size, min(len(at) - first, len(some) + ahead + 1)), dtype=np.uint64)
        blocks[:block] = np.take(values, at[first : first + blocks.shape[1]] + np.arange(block)[:, None], mode="clip")
        _transform(blocks)
        near = np.minimum(np.arange(len(some)) + ahead, blocks.shape[1] - 1)
        one, two = blocks[:, near], blocks[:, np.minimum(near + 1, blocks.shape[1] - 1)]
        # The second block lies half a transform further, which turns the sign of every odd frequency.
        two[block:] = _P - two[block:]
        one += two
        products = _invert(_times(_less(one), blocks[_negated(size), : len(some)]))[:block]
        products = _times(products, np.uint64(2 * pow(size, -1, PRIME) % PRIME))
        own = _less(squares[np.minimum(some + block, len(values))] + (_P - squares[some]))
        shifted = np.minimum(some + distances[:, None], len(values))
        theirs = _less(squares[np.minimum(shifted + block, len(values))] + (_P - squares[shifted]))
        d, i = np.nonzero(_less(own + theirs) == products)
        starts.append(some[i])
        found.append(distances[d])
    return np.concatenate(starts), np.concatenate(found)


def _same(words: np.ndarray, at: int, distance: int, stop: int) -> int:
    """How far, from ``at`` towards ``stop``, words equal those ``distance`` behind them."""
    step, size = (1, 32) if stop >= at else (-1, 32)
    begin = at
    while at != stop:
        reach = min(size, abs(stop - at))
        low = at if step > 0 else at - reach
        differ = words[low : low + reach] != words[low + distance : low + distance + reach]
        differ = differ if step > 0 else differ[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return abs(at - begin) + first
        at += step * reach
        size *= 2
    return abs(at - begin)


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = 24) -> list[tuple[int, int, int]]:
    """All maximal periodic stretches of at least three periods and ``least`` words, as (start, length, smallest period).

    ``words`` holds a number per word of several texts, one behind the other; text i lies between ``bounds[i]`` and
    ``bounds[i + 1]``, and no stretch crosses these. At each scale, texts are cut into blocks of twice the length of
    the scale before. A stretch whose period lies between one and two blocks holds a whole block that recurs one period later, so
    looking for every block in the window behind it finds them all. Each recurrence is then extended word by word. The first scale
    serves all shorter periods as well. ``least`` must be 24 or more.
    """
    if least < REPEATS * FIRST_BLOCK:
        raise ValueError(f"least must be at least {REPEATS * FIRST_BLOCK}")
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = (mixed >> np.uint64(33)) % _P
    squares = np.concatenate([[np.uint64(0)], np.cumsum(_times(values, values), dtype=np.uint64) % _P])
    lengths = np.diff(bounds)
    runs: dict[tuple[int, int], int] = {}
    block = FIRST_BLOCK
    while (long := np.flatnonzero(lengths >= max(least, REPEATS * block))).size:
        counts = -(-lengths[long] // block)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(bounds[long], counts) + number * block
        starts, distances = _recurrences(values, squares, at, block, 1)
        groups = [slice(None)]
        if block == FIRST_BLOCK:
            short = _recurrences(values, squares, at, block, 0)
            starts, distances = np.concatenate([short[0], starts]), np.concatenate([short[1], distances])
            # Here a distance may be a multiple of a shorter one, whose runs are to be known before.
            groups = [distances == d for d in range(1, 2 * block)]
        for group in groups:
            _extend(words, bounds, least, block, starts[group], distances[group], runs)
        block *= 2
    return sorted((start, length, period) for (start, length), period in runs.items())


def _extend(
    words: np.ndarray, bounds: np.ndarray, least: int, block: int, starts: np.ndarray, distances: np.ndarray, runs: dict[tuple[int, int], int]
) -> None:
    """Grow recurring blocks to whole runs and add those not yet known."""
    ends = bounds[np.searchsorted(bounds, starts, side="right")] if len(starts) else starts
    inside = starts + block + distances <= ends
    if runs and len(starts):
        # What lies in a known run whose period divides the distance leads to that run again.
        known = np.array(sorted((start, start + length, period) for (start, length), period in runs.items()))
        reach = np.maximum.accumulate(known[:, 1])
        furthest = np.maximum.accumulate(np.where(known[:, 1] == reach, np.arange(len(known)), 0))
        before = np.searchsorted(known[:, 0], starts, side="right") - 1
        over = known[furthest[np.maximum(before, 0)]]
        inside &= ~((before >= 0) & (over[:, 1] >= starts + block + distances) & (distances % over[:, 2] == 0))
    starts, distances, ends = starts[inside], distances[inside], ends[inside]
    if not len(starts):
        return
    order = np.lexsort((starts, distances))
    starts, distances, ends = starts[order], distances[order], ends[order]
    new = np.r_[True, (np.diff(starts) != block) | (np.diff(distances) != 0) | (np.diff(ends) != 0)]
    firsts = np.flatnonzero(new)
    lasts = np.r_[firsts[1:], len(starts)] - 1
    # Extension adds less than a block at either side, or else that block had recurred too.
    needed = np.maximum(least, REPEATS * distances[firsts])
    enough = starts[lasts] - starts[firsts] + 3 * block - 2 + distances[firsts] >= needed
    for first, last in zip(firsts[enough].tolist(), lasts[enough].tolist()):
        distance, end = int(distances[first]), int(ends[first])
        begin, stop = int(starts[first]), int(starts[last]) + block
        floor = int(bounds[np.searchsorted(bounds, begin, side="right") - 1])
        if _same(words, begin, distance, stop) < stop - begin:
            continue
        left = begin - _same(words, begin, distance, floor)
        right = stop + _same(words, stop, distance, end - distance)
        length = right - left + distance
        if length >= max(least, REPEATS * distance):
            runs[left, length] = min(distance, runs.get((left, length), distance))


def _runs_of(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """From rows (id, text) to (id, runs, collapsed)."""
    for batch in batches:
        at = 0
        for chunk in in_chunks(batch["text"]):
            split = [text.encode("utf-8", "replace").split() if text else [] for text in chunk]
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64)
            bounds = np.cumsum([0, *map(len, split)])
            runs: list[list[dict]] = [[] for _ in split]
            dropped: dict[int, np.ndarray] = {}
            for start, length, period in find_runs(words, bounds, least) if len(words) else []:
                document = int(np.searchsorted(bounds, start, side="right")) - 1
                start -= int(bounds[document])
                runs[document].append({"start": start, "length": length, "period": period})
                dropped.setdefault(document, np.zeros(len(split[document]), dtype=bool))[start + period : start + length] = True
            kept = [
                b" ".join(word for word, out in zip(text, dropped[i]) if not out) if i in dropped else b" ".join(text)
                for i, text in enumerate(split)
            ]
            ids = batch["id"].iloc[at : at + len(chunk)].tolist()
            at += len(chunk)
            yield pd.DataFrame({"id": pd.Series(ids, dtype=object), "runs": runs, "collapsed": [text.decode("utf-8") for text in kept]})


def periodic_runs(docs: DataFrame, least: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find where documents repeat the same words, and write each such passage only once.

    A run is a stretch of words with a smallest period q, repeated at least three times and ``least`` words long, that its
    neighbours do not continue. Words are what stands between ASCII white space, compared exactly, over whole texts.

    Returns a row per row of ``docs``: its id, ``runs`` (``start``, ``length``, ``period`` in words, by start, then period) and
    ``collapsed``, the words outside the second and later periods of all runs, joined by single spaces. Null and empty texts have no
    runs and an empty ``collapsed``; null and repeated ids stay as they are, and an empty table gives no rows. Other columns are not
    returned. Documents are handled where they are read, without a shuffle.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).mapInPandas(
        lambda batches: _runs_of(batches, least), "id string, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
    return found.select(F.col("id").cast(id_type).alias(doc_id), "runs", "collapsed")


def longest_run(runs: Column) -> Column:
    """The run with the most periods, compared as exact fractions; of equal ones the first, then that of the smaller period."""
    none = F.try_element_at(runs, F.lit(1))
    return F.aggregate(
        runs, none, lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and digests of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", longest_run(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{field}").alias(field) for field in ("start", "length", "period")],
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )
