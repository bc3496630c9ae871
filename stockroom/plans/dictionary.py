"""Data-dictionary jobs: the full dictionary and its single-field views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import coverage, profile
from stockroom.operators.relational import global_rank
from stockroom.plans import common
from stockroom.sources import job_output_dir, read_table, write_tables
from stockroom.sources.sinks import staged

_COLS = config.STANDARD_COLUMNS


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.clean_for_kpis(spark, tables_dir)


def _publish_dictionary(df: DataFrame, notes: DataFrame, columns: list[str], path: str, out_dir: str | None) -> None:
    """Profile ``df`` and write the dictionary to ``path``.

    The value frequencies feed four parts of the dictionary; they are staged once as files so
    each part reads them instead of recomputing the unpivot and its aggregation.
    """
    with staged(profile.digest_frequencies(df, "line_id", columns), out_dir) as freq:
        write_tables({"dictionary": profile.data_dictionary(df, "line_id", notes, columns, freq=freq)}, path)


def data_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the clean table's seven columns with the column notes; write and return it.

    The clean table is staged once, so de-duplication runs once for all parts of the profile.
    """
    notes = read_table(spark, tables_dir, "column_notes")
    path = job_output_dir(spark, "data_dictionary", tables_dir, out_dir)
    with staged(_clean(spark, tables_dir).select("line_id", *_COLS), out_dir) as clean:
        _publish_dictionary(clean, notes, _COLS, path, out_dir)
    return spark.read.parquet(f"{path}/dictionary")


def extended_data_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the clean table together with its lines' source files, the standard columns first; write and return it.

    Any further column of the profiled table gets a row, with its type taken from the schema.
    """
    notes = read_table(spark, tables_dir, "column_notes")
    path = job_output_dir(spark, "extended_data_dictionary", tables_dir, out_dir)
    clean = _clean(spark, tables_dir)
    source = common.files(spark, tables_dir).select("file_id", "site", "file_name", "received_at")
    with staged(clean.join(source, "file_id", "left").select(*clean.columns, *source.columns[1:]), out_dir) as rows:
        _publish_dictionary(rows, notes, profile.known_first(rows.columns), path, out_dir)
    return spark.read.parquet(f"{path}/dictionary")


def raw_lines_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile all ten columns of the raw stock lines with the column notes; write and return it."""
    lines = common.lines(spark, tables_dir)
    notes = read_table(spark, tables_dir, "column_notes")
    path = job_output_dir(spark, "raw_lines_dictionary", tables_dir, out_dir)
    _publish_dictionary(lines, notes, lines.columns, path, out_dir)
    return spark.read.parquet(f"{path}/dictionary")


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type label of each clean column."""
    return profile.profile_types(_clean(spark, tables_dir), _COLS)


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per clean column."""
    clean = _clean(spark, tables_dir)
    card = profile.profile_cardinality(profile.value_frequencies(clean, "line_id", _COLS))
    return (
        profile.profile_types(clean, _COLS)
        .join(card, "position", "left")
        .select("position", "column", F.coalesce("cardinality", F.lit(0)).alias("cardinality"))
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and their share per clean column."""
    return profile.profile_totals(_clean(spark, tables_dir), _COLS).select("position", "column", "null_n", "null_pct")


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max of the numeric clean columns; null for text columns."""
    return profile.profile_totals(_clean(spark, tables_dir), _COLS).select("position", "column", "min", "max")


def column_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five distinct values of each text column by arrival, cut to 25 characters."""
    clean = common.clean_for_kpis(spark, tables_dir, list(config.TEXT_COLUMNS))
    text = [(i, c) for i, c in enumerate(_COLS, 1) if c in config.TEXT_COLUMNS]
    freq = profile.value_frequencies(clean.select("line_id", *[c for _, c in text]), "line_id", [c for _, c in text])
    examples = profile.profile_examples(freq)
    names = clean.sparkSession.createDataFrame(
        [(k, i, c) for k, (i, c) in enumerate(text, 1)], "_k int, position int, column string"
    )
    return (
        names.join(examples.withColumnRenamed("position", "_k"), "_k", "left")
        .select("position", "column", F.coalesce("examples", F.lit("")).alias("examples"))
    )


def unit_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent upper-cased units of the clean table."""
    clean = common.clean(spark, tables_dir, ["uom"]).select("line_id", "uom")
    return profile.top_values(profile.value_frequencies(clean, "line_id", ["uom"]), 1)


def unit_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per standard unit, ranked by count, ties by unit."""
    counts = common.clean(spark, tables_dir, ["uom"]).groupBy("uom").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, [F.desc("n"), F.asc("uom")]).select("uom", "n", "rank")


def month_domain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reporting month, the clean rows whose upper-cased label equals it."""
    clean = common.clean(spark, tables_dir, ["mese_rif"]).select("line_id", "mese_rif")
    found = profile.domain_values(profile.value_frequencies(clean, "line_id", ["mese_rif"]), 1)
    months = clean.sparkSession.createDataFrame(
        [(m, i) for i, m in enumerate(config.MONTHS, 1)], "mese string, mese_n int"
    )
    return (
        months.join(found.select(F.col("value").alias("mese"), "n"), "mese", "left")
        .select("mese", "mese_n", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .withColumn("occurs", F.col("n") > 0)
    )


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct non-null values per clean column."""
    return coverage.approx_cardinality(_clean(spark, tables_dir), _COLS)
