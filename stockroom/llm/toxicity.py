"""Toxicity scores of whole documents from a recurrent network over overlapping windows of words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import recurrent
from stockroom.llm.common import ascii_words, in_chunks, read

WINDOW = 32
STRIDE = 16
BUCKETS = 1 << 20
CHARACTER_RUNS = (3, 4, 5)
INPUTS = 4
MAX_WORD = 40
# Marks and spaces (no-break, ideographic and the widths from U+2000) that join words into longer ones.
JOINTS = re.compile(rb"(?:[-_/\\=&?#:+|~]|\xc2\xa0|\xe3\x80\x80|\xe2\x80[\x80-\x8b\xaf])+")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, those of over ``MAX_WORD`` bytes in pieces that each take a place in the windows.

    Long words are split where marks or other than ASCII spaces join shorter ones. What is still too long, such as a sentence
    without spaces, becomes parts of ``MAX_WORD`` bytes that overlap by half. A space, which no word contains, stands at
    each end of a part where the word goes on.
    """
    words = ascii_words(text)
    if max(map(len, words), default=0) <= MAX_WORD:
        return words
    half, found = MAX_WORD // 2, []
    for word in words:
        for piece in [word] if len(word) <= MAX_WORD else list(filter(None, JOINTS.split(word))) or [word]:
            for at in range(0, len(piece) - half, half) if len(piece) > MAX_WORD else (0,):
                end = at + MAX_WORD
                found.append(b" " * (at > 0) + piece[at:end] + b" " * (end < len(piece)))
    return found


def _buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word (first) and of its character runs, and where each word's buckets begin.

    Runs include marks for the word's start and end, which parts of a word have only where the word has them.
    """
    marked = [b"\x02%b\x03" % w for w in words]
    marked = [w.replace(b"\x02 ", b"").replace(b" \x03", b"") if b" " in w else w for w in marked]
    lengths = np.array([len(w) for w in marked])
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(len(text))  # characters to the word's end
    factor = np.uint64(0x9E3779B97F4A7C15)
    found, owner = [], []
    owners = np.repeat(np.arange(len(words)), lengths)
    whole = np.zeros(len(words), np.uint64)
    for i in range(int(lengths.max(initial=0))):
        here = lengths > i
        whole[here] = (whole[here] ^ text[starts[here] + i]) * factor
    found.append(whole)
    owner.append(np.arange(len(words)))
    for n in CHARACTER_RUNS:
        run = np.full(max(len(text) - n + 1, 0), n, np.uint64)
        for k in range(n):
            run = (run ^ text[k : len(text) - n + 1 + k]) * factor
        inside = left[: len(run)] >= n
        found.append(run[inside])
        owner.append(owners[: len(run)][inside])
    order = np.argsort(np.concatenate(owner), kind="stable")
    values = (np.concatenate(found)[order] >> np.uint64(44)).astype(np.int64)
    counts = np.bincount(np.concatenate(owner), minlength=len(words))
    return values, np.cumsum(counts) - counts


def word_inputs(words: list[bytes], evidence: np.ndarray) -> np.ndarray:
    """A row per word: the evidence of the word, and the mean, largest and smallest evidence of its character runs."""
    if not words:
        return np.zeros((0, INPUTS), np.float32)
    buckets, starts = _buckets(words)
    values = evidence[buckets]
    word = values[starts]
    counts = np.diff(np.r_[starts, len(values)]) - 1
    mean = (np.add.reduceat(values, starts) - word) / np.maximum(counts, 1)
    masked = values.copy()
    masked[starts] = 0
    high, low = np.maximum.reduceat(masked, starts), np.minimum.reduceat(masked, starts)
    return np.stack([word, mean, high, low], axis=1).astype(np.float32)


def windows_of(positions: np.ndarray) -> np.ndarray:
    """All windows of ``WINDOW`` words, ``STRIDE`` apart, over a text given as word numbers; 0 fills the last."""
    count = max(0, -(-(len(positions) - WINDOW) // STRIDE)) + 1
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
    padded[: len(positions)] = positions
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _evidence(texts: list[set[bytes]], labels: np.ndarray) -> np.ndarray:
    """For each bucket, the log ratio of how often toxic and other texts hold it, near 0 for rare ones."""
    seen = np.zeros((2, BUCKETS), np.float32)
    for words, label in zip(texts, labels):
        if words:
            seen[label, np.unique(_buckets(list(words))[0])] += 1
    n = np.maximum(np.bincount(labels, minlength=2), 1)
    rates = (seen + 1) / (n[:, None] + 2)
    return (np.log(rates[1] / rates[0]) - np.log((n[0] + 2) / (n[1] + 2)) * (seen.sum(axis=0) == 0)).astype(np.float32)


@dataclass
class Model:
    """What scoring needs: evidence per hash bucket and the network's weights."""

    evidence: np.ndarray
    weights: recurrent.Weights

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Scores texts with a model; projected inputs of up to ``limit`` words are kept, those met first for good.

    ``limit`` is at least two windows. Texts with more words than that are scored block by block.
    """

    def __init__(self, model: Model, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.known: dict[bytes, int] = {b"": 0}
        self.projected = tuple(np.zeros((limit + 1, p.shape[1]), np.float32) for p in self._project([b""]))
        self._add([b""], 0)

    def _project(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        inputs = word_inputs(words, self.model.evidence)
        if words[0] == b"":
            inputs[0] = 0
        return recurrent.project(inputs, self.model.weights)

    def _add(self, words: list[bytes], at: int) -> None:
        for i in range(0, len(words), 20_000):  # hashing long words takes some kB for each
            some = words[i : i + 20_000]
            for table, rows in zip(self.projected, self._project(some)):
                table[at + i : at + i + len(some)] = rows

    def _learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.limit:
            for word in list(islice(self.known, self.limit // 2, None)):
                del self.known[word]
            new = [w for w in words if w not in self.known]
        if new:
            self._add(new, len(self.known))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def _blocks(self, texts: list[str | None]) -> Iterator[list[tuple[int, list[bytes]]]]:
        """Groups of numbered word lists that hold all windows of the texts, each with few enough words for the table.

        A text that is too long for one group is cut into lists that overlap as windows do, so its windows stay the same.
        """
        most = self.limit // 2
        step = (most - WINDOW + STRIDE) // STRIDE * STRIDE
        group, size = [], 0
        for number, text in enumerate(texts):
            words = words_of(text)
            for at in range(0, max(len(words) - WINDOW + STRIDE, 1), step):
                block = words[at : at + step + WINDOW - STRIDE]
                if size + len(block) > most:
                    yield group
                    group, size = [], 0
                group.append((number, block))
                size += len(block)
        if group:
            yield group

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """The largest log odds among each text's windows."""
        best = np.full(len(texts), -np.inf, np.float32)
        for group in self._blocks(texts):
            self._learn(set(chain.from_iterable(words for _, words in group)))
            windows = [windows_of(np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))) for _, words in group]
            rows = np.concatenate(windows)
            scores = np.concatenate(
                [recurrent.logits(self.projected, rows[i : i + 2048], self.model.weights) for i in range(0, len(rows), 2048)]
            )
            np.maximum.at(best, np.repeat([number for number, _ in group], [len(w) for w in windows]), scores)
        return best


def train(texts: list[str | None], labels: list[int], hidden: int = 8, rounds: int = 4, steps: int = 150, seed: int = 7) -> Model:
    """Fit the network to labelled texts.

    Evidence for a training text comes from the other half of the texts, so the network never sees a text's own label in
    its inputs. A toxic text need only be toxic somewhere: each round trains on the window that scores highest so far in
    every text, and on as many other windows of texts that are not toxic, in ``steps`` random batches. Empty texts that are
    not toxic are added, so that what fills a short text's window counts for nothing.
    """
    rng = np.random.default_rng(seed)
    empty = len(texts) // 20 + 1
    texts = [*texts, *[""] * empty]
    target = np.array([*labels, *[0] * empty], np.int64)
    split = [words_of(text) for text in texts]
    distinct = [set(words) for words in split]
    half = rng.permutation(len(texts)) % 2
    rows, inputs, owner = [], [np.zeros((1, INPUTS), np.float32)], []
    total = 1
    for side in (0, 1):
        learned = _evidence([distinct[i] for i in np.flatnonzero(half != side)], target[half != side])
        members = np.flatnonzero(half == side)
        words = sorted(set(chain.from_iterable(distinct[i] for i in members)))
        number = dict(zip(words, range(total, total + len(words))))
        inputs.append(word_inputs(words, learned))
        total += len(words)
        for i in members:
            found = windows_of(np.fromiter(map(number.__getitem__, split[i]), np.int32, len(split[i])))
            rows.append(found)
            owner.append(np.full(len(found), i))
    table, windows, owners = np.concatenate(inputs), np.concatenate(rows), np.concatenate(owner)
    weights = recurrent.initial_weights(INPUTS, hidden, seed)
    scores = np.maximum(table[windows, 2].max(axis=1), table[windows, 0].max(axis=1))
    adam = recurrent.Adam()
    for _ in range(rounds):
        order = np.lexsort((rng.random(len(scores)), -scores, owners))
        top = order[np.r_[True, owners[order][1:] != owners[order][:-1]]]
        clean = np.flatnonzero(target[owners] == 0)
        chosen = np.concatenate([top, rng.choice(clean, min(len(top), len(clean)), replace=False)])
        for _ in range(steps):
            batch = rng.choice(chosen, min(128, len(chosen)), replace=False)
            _, gradient = recurrent.loss_and_gradient(
                table[windows[batch].T], target[owners[batch]].astype(np.float32), weights
            )
            adam.apply(weights, gradient)
        projected = recurrent.project(table, weights)
        scores = np.concatenate(
            [recurrent.logits(projected, windows[i : i + 2048], weights) for i in range(0, len(windows), 2048)]
        )
    return Model(_evidence(distinct, target), weights)


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 1000, max_other: int = 2000) -> Model | None:
    """Train on at most ``max_toxic`` and ``max_other`` labelled documents; None unless both labels occur.

    ``labels`` (``doc_id``, ``toxic``) names the documents to learn from. The sample holds the ids with the smallest
    hashes, so it is the same in every run; null ids, labels and repeated rows are left out.
    """
    known = labels.filter(F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    picked = [
        known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((1, max_toxic), (0, max_other))
    ]
    ids = {row.doc_id: row.toxic for part in picked for row in part.collect()}
    sample = docs.filter(F.col("doc_id").isin(list(ids))).select("doc_id", "text").collect()
    rows = sorted({row.doc_id: row.text for row in sample}.items())
    targets = [ids[doc_id] for doc_id, _ in rows]
    return train([text for _, text in rows], targets) if len(set(targets)) == 2 else None


def score_toxicity(docs: DataFrame, model: Model | None, text: str = "text") -> Column:
    """A column with each document's toxicity from 0 to 1: the highest score among all windows of its whole text.

    A null or empty text scores as one empty window. Without a model every score is 0. Rows are scored each on their own,
    in the tasks that read them; the model is the only thing sent out and its size is fixed.
    """
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for batch in batches:
            parts = [scorer.logits(chunk) for chunk in in_chunks(batch)]
            found = np.concatenate(parts) if parts else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-found.astype(np.float64))))

    return F.pandas_udf(score, "double")(F.col(text))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_report(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs, read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
