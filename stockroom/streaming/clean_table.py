"""The clean stock table as a series of complete versions.

New lines arrive as batches, each in files of its own. A merge folds the waiting batches into the months that they touch,
writes these months anew into a fresh folder, and then publishes a version: a small file that says in which folder each month lies.
Readers follow the latest version, so they see the table before or after a merge and never a mix. A merge that stops half-way
leaves a folder that no version names. The files of a month follow its size, however many batches it came in.

Layout below the table's folder: ``batches/batch=<id>``, ``months/<folder>/mese_rif=<label>`` and ``versions/<number>.json``.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockroom import config
from stockroom.operators.cleaning import CLEAN_COLUMNS, clean_values, keep_first
from stockroom.plans.cleaning import month_label_filter
from stockroom.sources import read_dataset, write_dataset
from stockroom.sources.tables import CLEAN_STOCK


@dataclass(frozen=True)
class Version:
    """Where the rows of a version lie.

    ``months`` names the folder of each month label; the missing and the empty label share one. ``waiting`` holds the ids
    of batches that are not merged yet, and ``last`` the highest id that was ever added.
    """

    number: int = 0
    months: tuple[tuple[str | None, str], ...] = ()
    waiting: tuple[int, ...] = ()
    last: int = -1


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def latest(spark: SparkSession, table: str) -> Version:
    """The current version; a table that does not exist yet is version 0 without rows."""
    files, path = _files(spark, table)
    folder = path(f"{table}/versions")
    if not files.exists(folder):
        return Version()
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json") and not name.startswith((".", "_"))]
    if not numbers:
        return Version()
    text = spark.read.text(f"{table}/versions/{max(numbers):08}.json", wholetext=True).first()[0]
    stored = json.loads(text)
    return Version(max(numbers), tuple(map(tuple, stored["months"])), tuple(stored["waiting"]), stored["last"])


def _publish(spark: SparkSession, table: str, version: Version) -> Version:
    """Make ``version`` the next one: its file appears under its name only when it is complete."""
    version = replace(version, number=version.number + 1)
    files, path = _files(spark, table)
    draft, final = path(f"{table}/versions/_{uuid.uuid4().hex}"), path(f"{table}/versions/{version.number:08}.json")
    out = files.create(draft)
    out.write(bytearray(json.dumps({"months": version.months, "waiting": version.waiting, "last": version.last}).encode()))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another run has published version {version.number} of {table}")
    return version


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batches/batch={batch_id}"


def register_batches(spark: SparkSession, table: str, ids: Iterable[int]) -> Version:
    """Let batches that lie in their folders wait for the next merge; ids must rise from one call to the next."""
    version = latest(spark, table)
    new = tuple(sorted(i for i in ids if i > version.last))
    return _publish(spark, table, replace(version, waiting=version.waiting + new, last=new[-1])) if new else version


def add_batch(lines: DataFrame, table: str, batch_id: int) -> Version:
    """Clean raw stock lines and add them as a batch; a batch that was added before is left as it is."""
    spark = lines.sparkSession
    if latest(spark, table).last < batch_id:
        first = keep_first(clean_values(lines.select(*CLEAN_COLUMNS)), config.KEY_COLUMNS, ["line_id"])
        first.write.mode("overwrite").parquet(batch_folder(table, batch_id))
    return register_batches(spark, table, [batch_id])


def read_months(spark: SparkSession, table: str, months: Iterable[tuple[str | None, str]]) -> DataFrame:
    """The rows of some months, each from its own folder."""
    labels = defaultdict(list)
    for label, folder in months:
        labels[folder].append(label)
    parts = [read_dataset(spark, f"{table}/months/{f}", CLEAN_STOCK, month_label_filter(named)) for f, named in labels.items()]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], CLEAN_STOCK))


def _labels(rows: DataFrame) -> set[str | None]:
    """The month labels of the rows, which are the table's partitions: a handful of spellings."""
    return {row["mese_rif"] or None for row in rows.select("mese_rif").distinct().collect()}


def merge_batches(spark: SparkSession, table: str) -> Version:
    """Fold the waiting batches into the months they touch and publish the result; without any, nothing is written.

    Of every key the line with the smallest ``line_id`` stays, so the order and the cut of batches do not matter. Months that
    no batch touches keep their files.
    """
    version = latest(spark, table)
    if not version.waiting:
        return version
    waiting = spark.read.schema(CLEAN_STOCK).parquet(*[batch_folder(table, i) for i in version.waiting])
    # Batches may be very many small files, so they are read for their labels only where there are months to fold them into.
    touched = _labels(waiting) if version.months else set()
    before = read_months(spark, table, [(label, folder) for label, folder in version.months if label in touched])
    merged = keep_first(before.unionAll(waiting.select(*before.columns)), config.KEY_COLUMNS, ["line_id"])
    folder = uuid.uuid4().hex
    write_dataset(merged, f"{table}/months/{folder}")
    touched = touched or _labels(read_dataset(spark, f"{table}/months/{folder}", CLEAN_STOCK))
    months = dict(version.months) | dict.fromkeys(touched, folder)
    return _publish(spark, table, replace(version, months=tuple(months.items()), waiting=()))


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean stock table as of its latest version."""
    return read_months(spark, table, latest(spark, table).months)
