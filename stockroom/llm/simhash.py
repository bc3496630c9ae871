"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import ascii_words, read, stage
from stockroom.llm.components import connected_components

BITS = 64
SEED = 42
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is 1 if over half of the shingles' hashes have it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = ascii_words(text)
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(len(hashes), 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


@dataclass(frozen=True)
class Partition:
    """Bits of the fingerprint that are searched together, and how many of them may differ (-1: not searched)."""

    bits: tuple[int, ...]
    threshold: int


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, how many have both; 2080 sums over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["fp"].to_numpy(dtype=np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(batch)
        i, j = np.triu_indices(BITS)
        yield pd.DataFrame({"i": [-1, *i], "j": [-1, *j], "n": [n, *total[i, j].astype(np.int64)]})

    counts = np.zeros((BITS, BITS))
    n = 0
    for row in prints.select("fp").mapInPandas(count, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        if row[0] < 0:
            n = row[2]
        else:
            counts[row[0], row[1]] = counts[row[1], row[0]] = row[2]
    return n, counts


def _groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal groups, each grown by the bit most correlated with those it has."""
    free, groups = set(range(BITS)), []
    for part in range(parts):
        width = BITS // parts + (part < BITS % parts)
        i = max(free, key=lambda b: (max((correlation[b, c] for c in free if c != b), default=0), -b))
        group = [i]
        free.remove(i)
        while len(group) < width:
            i = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(i)
            free.remove(i)
        groups.append(group)
    return groups


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[Partition]:
    """Choose partitions and thresholds that find every pair of fingerprints within ``distance`` at the least cost.

    Thresholds t of m partitions suffice when they sum to ``distance - m + 1``: a pair that exceeds all of them
    differs in more than ``distance`` bits. Correlated bits share a partition, which leaves the partitions with unlike
    powers to discern. For every number of partitions, dynamic programming over the partitions spends the sum where it
    costs the least, counting the keys to write and the pairs to compare. The latter are estimated from how often bits
    and neighbouring pairs of bits agree between two fingerprints.
    """
    n = max(n, 1)
    one = np.diag(both) / n
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-12))
    correlation = np.abs(both / n - np.outer(one, one)) / np.outer(spread, spread)
    agree = one**2 + (1 - one) ** 2

    def agree_both(i: int, j: int) -> float:
        p = both[i, j] / n
        cells = (p, one[i] - p, one[j] - p, 1 - one[i] - one[j] + p)
        return sum(c * c for c in cells)

    def cost(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        same = agree[bits[0]]
        for i, j in zip(bits, bits[1:]):
            same *= agree_both(i, j) / agree[i]
        odds = [(1 - agree[b]) / agree[b] for b in bits]
        ways = [1.0] + [0.0] * threshold
        for o in odds:
            for t in range(threshold, 0, -1):
                ways[t] += ways[t - 1] * o
        return n * comb(len(bits), threshold) * 20 + n * n / 2 * same * sum(ways)

    best: tuple[float, list[Partition]] | None = None
    for parts in range(1, distance + 2):
        groups = _groups(correlation, parts)
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # threshold + 1 spent so far -> cost, thresholds
        for group in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in table.items():
                for threshold in range(-1, distance + 1 - spent):
                    option = (so_far + cost(group, threshold), [*chosen, threshold])
                    at = spent + threshold + 1
                    if at not in step or option < step[at]:
                        step[at] = option
            table = step
        total, thresholds = table[distance + 1]
        if best is None or total < best[0]:
            best = total, [Partition(tuple(g), t) for g, t in zip(groups, thresholds)]
    return best[1]


def _keys(prints: DataFrame, partitions: list[Partition]) -> DataFrame:
    """A row per fingerprint and search key: a partition's bits with as many masked as may differ."""
    masks = []
    for part, partition in enumerate(partitions):
        if partition.threshold >= 0:
            whole = sum(1 << bit for bit in partition.bits)
            for free in combinations(partition.bits, partition.threshold):
                mask = whole & ~sum(1 << bit for bit in free)
                signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
                masks.append(F.struct(F.lit(len(masks)).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed)).alias("value")))
    keyed = prints.select("fp", "node", F.explode(F.array(*masks)).alias("key"))
    return keyed.select(F.xxhash64("key.mask", "key.value").alias("key"), "fp", "node")


def _links(distance: int):
    """Per search group, links that join all fingerprints within ``distance`` of each other, never all pairs."""

    def forest(fp: np.ndarray, node: np.ndarray) -> list[tuple[int, int]]:
        links, roots = [], np.arange(len(fp))
        for i in range(len(fp) - 1):
            near = np.flatnonzero(np.bitwise_count(fp[i + 1 :] ^ fp[i]) <= distance) + i + 1
            for root in np.unique(roots[near]):
                if root != roots[i]:
                    links.append((node[i], node[near[roots[near] == root][0]]))
                    roots[roots == root] = roots[i]
        return links

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None

        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            group = rows["group"].to_numpy()
            fp = rows["fp"].to_numpy(dtype=np.int64).view(np.uint64)
            node = rows["node"].to_numpy()
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
            found: list[tuple[int, int]] = []
            sizes = np.diff(cuts)
            twos = cuts[:-1][sizes == 2]
            close = twos[np.bitwise_count(fp[twos] ^ fp[twos + 1]) <= distance]
            found += zip(node[close], node[close + 1])
            for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
                found += forest(fp[start : start + size], node[start : start + size])
            return pd.DataFrame(found, columns=["a", "b"]).drop_duplicates()

        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(rows["group"].to_numpy(), rows["group"].iloc[-1])) if len(rows) else 0
            if last:
                yield solve(rows.iloc[:last])
            rest = rows.iloc[last:]
        if rest is not None and len(rest):
            yield solve(rest)

    return link


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints (``fp``, named by ``node``) within ``distance`` bits.

    Every two such fingerprints end up connected, by themselves or through others as close to each other. Fingerprints
    that share a search key meet in one group. A group of more than ``BLOCK`` rows is dealt to blocks, and each
    two of its blocks are compared in a group of their own, so no task holds more than two blocks at once.
    """
    partitions = plan_partitions(*_bit_counts(prints), distance)
    keys = stage(_keys(prints, partitions))
    shared = stage(keys.groupBy("key").count().filter("count > 1"))
    placed = keys.join(shared, "key").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    meets = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    grouped = meets.select(group.alias("group"), "fp", "node").repartition("group").sortWithinPartitions("group")
    return grouped.mapInPandas(_links(distance), prints.select(F.col("node").alias("a"), F.col("node").alias("b")).schema)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``distance`` bits, directly or through others.

    Returns a row per document: its id, ``fingerprint`` (signed 64-bit), ``component_id``, the smallest id of its group, itself
    included, ``text_key``, a hash of its text, and ``first``, which is true for one id and text of every group. Documents without words
    have fingerprint 0 and are linked like any other. Equal fingerprints are reduced to one before the search, so thousands of copies
    cost no more than one. Null ids come last, so a component is null only where no document of the group has an id. Repeated rows
    give repeated results, and an empty table an empty one.
    """
    values = F.pandas_udf(
        lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype=np.uint64).astype(np.int64), "long"
    )
    marked = stage(docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), values(F.col(text)).alias("fp")))
    row = F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key")
    prints = stage(marked.groupBy("fp").agg(F.min(row).alias("least")))
    # Fingerprints name themselves in the search, so it needs no ids and no distinct ones.
    roots = connected_components(near_links(prints.select("fp", F.col("fp").alias("node")), distance))
    grouped = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    leasts = grouped.groupBy("root").agg(F.min("least").alias("least"))
    found = marked.join(stage(grouped.select("fp", "root").join(leasts, "root").select("fp", "least")), "fp")
    return found.select(
        F.col("id").alias(doc_id),
        F.col("fp").alias("fingerprint"),
        F.col("least.id").alias("component_id"),
        "text_key",
        row.eqNullSafe(F.col("least")).alias("first"),
    )


def keep_one_of_each(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group that ``near_duplicates`` found: that of the smallest id, or any where none has an id.

    Documents are told apart by id and text, so different texts under one id are judged each on their own.
    """
    keys = {"__id": F.col(doc_id), "__text": F.xxhash64(text)}
    chosen = groups.filter("first").select(F.col(doc_id).alias("__one"), F.col("text_key").alias("__key")).distinct()
    same = F.col("__id").eqNullSafe(F.col("__one")) & (F.col("__text") == F.col("__key"))
    kept = docs.withColumns(keys).join(chosen, same, "left_semi")
    copy = F.row_number().over(Window.partitionBy("__id", "__text").orderBy(F.lit(0)))
    return kept.withColumn("__copy", copy).filter("__copy = 1").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
