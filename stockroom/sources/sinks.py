"""Result sinks and the shared output folder.

Results are written under the folder the cluster names in ``spark.checkpoint.dir`` (shared
storage), unless a job is given its own output folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

OUTPUT_SUBDIR = "stockroom"


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="stockroom-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder for a named result: ``out_dir/name`` or ``<spark.checkpoint.dir>/stockroom/name``."""
    base = out_dir.rstrip("/") if out_dir else f"{_shared_root(spark)}/{OUTPUT_SUBDIR}"
    return f"{base}/{name}"


def source_output_dir(spark: SparkSession, name: str, source: str, out_dir: str | None = None) -> str:
    """Folder for a result that accumulates over runs (stream state), one per source folder."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return output_dir(spark, f"{name}/source={digest}", out_dir)


def job_output_dir(spark: SparkSession, name: str, tables_dir: str, out_dir: str | None = None) -> str:
    """Folder for a job's published result.

    ``out_dir/name`` when the caller names a folder; otherwise a folder per job and source
    under the shared root, so runs over different table sets never replace each other's files.
    """
    if out_dir:
        return output_dir(spark, name, out_dir)
    return source_output_dir(spark, name, tables_dir)


def scratch_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """A new, unique folder for intermediate results of one run."""
    return output_dir(spark, f"_scratch/{uuid.uuid4().hex}", out_dir)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def staged(df: DataFrame, out_dir: str | None = None) -> Iterator[DataFrame]:
    """Write ``df`` once to a fresh scratch folder and yield it read back from there.

    For intermediates that feed several outputs: they are computed once, later steps read
    files instead of the whole lineage, and a lost executor costs a re-read, not a
    recomputation. The folder is removed when the block ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, out_dir)
    df.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_own_folder(spark, path)


# Partition folders cannot tell an empty label from a missing one, so the exact label is kept with the rows.
LABEL = "exact_label"


def _labelled(df: DataFrame, partition_by: str) -> DataFrame:
    return df.withColumn(LABEL, F.col(partition_by))


def write_dataset(df: DataFrame, path: str, partition_by: str = "mese_rif") -> None:
    """Overwrite a Parquet dataset, partitioned by month by default."""
    _labelled(df, partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)


def append_dataset(df: DataFrame, path: str, partition_by: str = "mese_rif") -> None:
    """Add rows to a dataset written by ``write_dataset``."""
    _labelled(df, partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, where: Column | None = None, partition_by: str = "mese_rif"
) -> DataFrame:
    """Read a dataset written by ``write_dataset``, its partition values as the exact text.

    ``where`` may filter on the partition column, so that only matching partitions are scanned.
    """
    stored = StructType([*schema.fields, StructField(LABEL, schema[partition_by].dataType)])
    df = spark.read.schema(stored).parquet(path)
    df = df if where is None else df.filter(where)
    return df.select(*[F.col(LABEL).alias(c) if c == partition_by else F.col(c) for c in schema.fieldNames()])


def refresh_partitions(df: DataFrame, path: str, partition_by: str = "mese_rif") -> None:
    """Replace only the partitions that ``df`` has rows for, leaving the others untouched."""
    (
        _labelled(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one CSV file with a header row; nulls become empty fields."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> None:
    """Save named result tables, one sub-folder each."""
    for name, df in tables.items():
        df.write.mode("overwrite").format(fmt).save(f"{folder}/{name}")
