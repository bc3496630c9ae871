"""Cleaning jobs: the clean stock table, its audit views and its incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_code, clean_label, clean_unit, period_ordinal, to_quantity
from stockroom.operators import cleaning as cleaning_ops
from stockroom.operators.cleaning import CLEAN_COLUMNS, clean_stock, clean_values, dropped_rows, keep_first
from stockroom.plans import common
from stockroom.sources import job_output_dir, read_dataset, refresh_partitions, write_dataset
from stockroom.sources.sinks import append_dataset, staged
from stockroom.sources.tables import CLEAN_STOCK


def clean_stock_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all stock lines, keep the first line per item-month key, write it by month.

    The table replaces the previous version at ``<out>/clean_stock`` and is returned as read
    back from there, so later steps start from the written files.
    """
    path = job_output_dir(spark, "clean_stock", tables_dir, out_dir)
    write_dataset(common.clean(spark, tables_dir), path)
    return read_dataset(spark, path, CLEAN_STOCK)


def dedup_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock lines that cleaning drops as repeats of a key, with the line kept in their place."""
    return dropped_rows(common.lines(spark, tables_dir))


def parse_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three quantity texts of every distinct line read as numbers by the strict rule."""
    parsed = common.lines(spark, tables_dir).select(
        "line_id", *[to_quantity(F.col(q)).alias(f"{q}_num") for q in config.QUANTITIES]
    )
    return parsed.dropDuplicates(["line_id"])


def _spellings(spark: SparkSession, tables_dir: str, column: str, alias: str) -> DataFrame:
    """Distinct raw values of a column with their line counts, nulls as one value."""
    return (
        common.lines(spark, tables_dir)
        .groupBy(F.col(column).alias(alias))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def normalize_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw code spelling, its clean code and the lines using it."""
    raw = _spellings(spark, tables_dir, "code", "raw_code")
    return raw.select("raw_code", clean_code(F.col("raw_code")).alias("code"), "lines")


def normalize_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw unit spelling, its standard unit (KG for unknown or junk) and the lines using it."""
    raw = _spellings(spark, tables_dir, "uom", "raw_uom")
    return raw.select("raw_uom", clean_unit(F.col("raw_uom")).alias("unit"), "lines")


def normalize_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw month label, its reporting month and ordinal, and whether it is reported."""
    raw = _spellings(spark, tables_dir, "mese_rif", "raw_label")
    month = clean_label(F.col("raw_label"))
    return raw.select(
        "raw_label",
        month.alias("month"),
        F.coalesce(month.isin(config.MONTHS), F.lit(False)).alias("reported"),
        period_ordinal(month).alias("mese_n"),
        "lines",
    )


def code_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean code, the raw spellings that collapse into it and their lines."""
    raw = _spellings(spark, tables_dir, "code", "raw_code").withColumn("code", clean_code(F.col("raw_code")))
    return (
        raw.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.sort_array(F.collect_list("raw_code")).alias("spellings"),
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("lines").alias("lines"),
        )
    )


def month_label_filter(labels: list) -> F.Column:
    """True for rows in the month partitions of ``labels``; the null and the empty label share one."""
    named = [m for m in labels if m]
    cond = F.coalesce(F.col("mese_rif").isin(named), F.lit(False)) if named else F.lit(False)
    return cond | F.nullif(F.col("mese_rif"), F.lit("")).isNull() if len(named) < len(labels) else cond


def refresh_clean_table(spark: SparkSession, new_lines: DataFrame, path: str, out_dir: str | None = None) -> None:
    """Merge newly arrived stock lines into the clean table at ``path``.

    The new lines are cleaned and reduced to one candidate per key, then compared with the
    keys and ``line_id`` of the existing rows in the months they touch (a column-pruned read).
    Candidates for new keys are appended to their month partitions; a month in which a
    candidate has a smaller ``line_id`` than the kept line is recomputed and replaced through
    a fresh scratch folder, since a job cannot overwrite the files it reads. Other partitions
    are not touched. The comparison is against the table as it is, so applying the same lines
    again changes nothing, also after a failure between the two writes.
    """
    candidates = keep_first(clean_values(new_lines.select(*CLEAN_COLUMNS)), config.KEY_COLUMNS, ["line_id"])
    # The distinct month labels of the new lines: a handful of spellings, used as a partition
    # filter so that only the touched partitions are scanned.
    touched = [r["mese_rif"] for r in new_lines.select("mese_rif").distinct().collect()]
    if not touched:
        return
    existing = read_dataset(spark, path, CLEAN_STOCK, month_label_filter(touched))
    kept = existing.select(*[F.col(c).alias(f"_k_{c}") for c in config.KEY_COLUMNS], F.col("line_id").alias("_kept"))
    cond = [candidates[c].eqNullSafe(kept[f"_k_{c}"]) for c in config.KEY_COLUMNS]
    changes = (
        candidates.join(kept, cond, "left")
        .filter(F.col("_kept").isNull() | (F.col("line_id") < F.col("_kept")))
        .withColumn("_replaces", F.col("_kept").isNotNull())
        .select(*CLEAN_COLUMNS, "_replaces")
    )
    with staged(changes, out_dir) as change_rows:
        replaced = [r["mese_rif"] for r in change_rows.filter("_replaces").select("mese_rif").distinct().collect()]
        if replaced:
            in_replaced = month_label_filter(replaced)
            months = read_dataset(spark, path, CLEAN_STOCK, in_replaced)
            merged = keep_first(
                months.unionByName(change_rows.filter(in_replaced).drop("_replaces")), config.KEY_COLUMNS, ["line_id"]
            )
            with staged(merged, out_dir) as rewritten:
                refresh_partitions(rewritten.select(*CLEAN_COLUMNS), path)
            appended = change_rows.filter(~in_replaced)
        else:
            appended = change_rows
        append_dataset(appended.drop("_replaces"), path)


def received_midpoint(files: DataFrame):
    """Half-way between the first and the last arrival time of the files; None without files."""
    row = files.agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")).first()
    return row["a"] and row["a"] + (row["b"] - row["a"]) / 2


def refresh_clean_months(
    spark: SparkSession, tables_dir: str, cutoff=None, out_dir: str | None = None
) -> DataFrame:
    """Build the clean table from files received up to ``cutoff``, then refresh it with the rest.

    ``cutoff`` defaults to half-way through the arrival times. The result equals the clean
    table over all stock lines.
    """
    files = common.files(spark, tables_dir).select("file_id", "received_at")
    cutoff = cutoff if cutoff is not None else received_midpoint(files)
    lines = common.lines(spark, tables_dir).join(files, "file_id", "left")
    # Lines of files without a known arrival time belong to the existing table.
    is_new = F.coalesce(F.col("received_at") > F.lit(cutoff), F.lit(False))
    old = lines.filter(~is_new).drop("received_at")
    new = lines.filter(is_new).drop("received_at")
    path = job_output_dir(spark, "clean_stock_refreshed", tables_dir, out_dir)
    write_dataset(clean_stock(old), path)
    refresh_clean_table(spark, new, path, out_dir)
    return read_dataset(spark, path, CLEAN_STOCK)


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later deliveries of an item-month whose different quantities first-wins cleaning ignores."""
    return cleaning_ops.ignored_corrections(common.lines(spark, tables_dir), common.files(spark, tables_dir))


def latest_wins_clean_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean stock table with the last-received delivery of each item-month kept."""
    return cleaning_ops.latest_clean_stock(common.lines(spark, tables_dir), common.files(spark, tables_dir))


def validate_stock_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set lines aside that break a column rule, with the columns at fault, and pass the rest on.

    Writes ``lines`` (passing, unchanged, each once) and ``set_aside`` (with ``broken``) and returns the
    ids of the latter. A code must hold letters or digits, a description some text, quantities numbers of at least 0
    and the month label a reporting month; any unit will do, since a missing one means KG.
    """
    path = job_output_dir(spark, "validated_lines", tables_dir, out_dir)
    lines = common.lines(spark, tables_dir).dropDuplicates(["line_id"])
    code, month = clean_code(F.col("code")), clean_label(F.col("mese_rif"))
    faults = {
        "code": F.coalesce(code, F.lit("")) == "",
        "description": F.coalesce(clean_label(F.col("description")), F.lit("")) == "",
        **{q: ~F.coalesce(to_quantity(F.col(q)) >= 0, F.lit(False)) for q in config.QUANTITIES},
        "mese_rif": ~F.coalesce(month.isin(config.MONTHS), F.lit(False)),
    }
    judged = lines.withColumn("broken", F.array_compact(F.array(*[F.when(f, F.lit(c)) for c, f in faults.items()])))
    with staged(judged, out_dir) as rows:
        rows.filter(F.size("broken") == 0).drop("broken").write.mode("overwrite").parquet(f"{path}/lines")
        rows.filter(F.size("broken") > 0).write.mode("overwrite").parquet(f"{path}/set_aside")
    return spark.read.parquet(f"{path}/set_aside").select("line_id", "file_id", "broken")
