"""Cleaning and first-wins de-duplication of stock lines.

The clean table has one row per ``(code, description, mese_rif)`` key, nulls equal to nulls,
holding the line that arrived first (smallest ``line_id``). De-duplication is a hash-style
grouping with a ``min`` over a struct led by the order column, so each map task first reduces
its own rows per key; a key that holds a large share of all lines is collapsed before the
shuffle instead of being sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clamp_and_fill, clean_code, clean_label, parsed_columns, standard_unit

CLEAN_COLUMNS = ["line_id", "file_id", "code", "description", "uom", "stock", "real", "outgoing", "mese_rif"]


def clean_values(df: DataFrame) -> DataFrame:
    """Normalize code and unit and clean the three quantities; other columns pass unchanged.

    Works on any frame with (some of) the standard text columns, so exported lines and
    conformed sheet rows are cleaned by the same expressions; absent columns are skipped.
    Texts are trimmed in a first projection and parsed in a second, so no value is trimmed
    twice.
    """
    present = set(df.columns)
    quantities = [q for q in config.QUANTITIES if q in present]
    staged = parsed_columns(df, quantities)
    replaced = {q: clamp_and_fill(F.col(f"_num_{q}")) for q in quantities}
    if "uom" in present:
        staged = staged.withColumn("_unit", clean_label(F.col("uom")))
        replaced["uom"] = standard_unit(F.col("_unit"))
    if "code" in present:
        replaced["code"] = clean_code(F.col("code"))
    return staged.withColumns(replaced).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key (nulls equal), the row that is smallest by ``order``.

    Rows equal in ``order`` and key are copies, so which one survives does not matter. The
    grouping has a partial (map-side) step, so hot keys are reduced where they are read.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    return df.groupBy(*keys).agg(winner).select(*keys, "_first.*").select(*df.columns)


def clean_stock(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The standard clean stock table from raw stock lines.

    ``columns`` narrows the result to the columns a consumer needs (``line_id`` and the key
    are always kept). The surviving line of a key depends only on ``line_id``, so the rows are
    the same; columns left out are neither parsed nor carried through the shuffle.
    """
    wanted = CLEAN_COLUMNS if columns is None else [c for c in CLEAN_COLUMNS if c in {"line_id", *config.KEY_COLUMNS, *columns}]
    cleaned = clean_values(lines.select(*wanted))
    return keep_first(cleaned, config.KEY_COLUMNS, ["line_id"])


def blank_code_as_null(clean: DataFrame) -> DataFrame:
    """Read the empty code as missing, as consumers of the written clean table do."""
    return clean.withColumn("code", F.nullif(F.col("code"), F.lit("")))


def clean_keys(lines: DataFrame) -> DataFrame:
    """``line_id`` and the clean key of every line, exact repeats included."""
    return lines.select("line_id", clean_code(F.col("code")).alias("code"), "description", "mese_rif")


def dropped_rows(lines: DataFrame) -> DataFrame:
    """Every stock line that cleaning drops, with the ``line_id`` kept for its key.

    Copies of a line are first counted per ``line_id`` (a partial aggregation, so a line
    delivered many times is reduced where it is read). The kept ``line_id`` per key comes from
    those counts, and one many-to-one join on the nullable key (null-safe equality) gives each
    line its kept line; a key holding a large share of the lines is split across tasks by
    adaptive skew-join handling. A dropped line appears once per copy; of the kept line all
    copies but one appear, so the result has as many rows as the lines minus the clean table.
    """
    copies = clean_keys(lines).groupBy("line_id", *config.KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    kept = copies.groupBy(*config.KEY_COLUMNS).agg(F.min("line_id").alias("kept_line_id"))
    kept = kept.withColumnsRenamed({c: f"_k_{c}" for c in config.KEY_COLUMNS})
    cond = [copies[c].eqNullSafe(kept[f"_k_{c}"]) for c in config.KEY_COLUMNS]
    extra = F.col("_copies") - F.when(F.col("line_id") == F.col("kept_line_id"), 1).otherwise(0)
    return (
        copies.join(kept, cond, "inner")
        .withColumn("_extra", extra.cast("int"))
        .filter(F.col("_extra") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_extra"))))
        .select("line_id", "kept_line_id", *config.KEY_COLUMNS)
    )


def ignored_corrections(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that lose de-duplication to a line of another file although their quantities differ.

    These are the corrections of revised or repeated deliveries that first-wins cleaning ignores:
    per clean key the kept line comes first, and every later line from another file of the same
    site whose cleaned stock, real or outgoing differs from the kept line's is listed once next to it.
    """
    cleaned = clean_values(lines.select(*CLEAN_COLUMNS))
    kept = keep_first(cleaned.drop("uom"), config.KEY_COLUMNS, ["line_id"]).select(
        *[F.col(c).alias(f"_k_{c}") for c in config.KEY_COLUMNS],
        F.col("line_id").alias("kept_line_id"),
        F.col("file_id").alias("kept_file_id"),
        *[F.col(q).alias(f"kept_{q}") for q in config.QUANTITIES],
    )
    cond = [cleaned[c].eqNullSafe(kept[f"_k_{c}"]) for c in config.KEY_COLUMNS]
    differs = F.lit(False)
    for q in config.QUANTITIES:
        differs = differs | (F.col(q) != F.col(f"kept_{q}"))
    site = files.select("file_id", "site")
    kept_site = site.select(F.col("file_id").alias("kept_file_id"), F.col("site").alias("_kept_site"))
    return (
        cleaned.join(kept, cond, "inner")
        .filter((F.col("line_id") != F.col("kept_line_id")) & (F.col("file_id") != F.col("kept_file_id")) & differs)
        .dropDuplicates(["line_id"])
        .join(site, "file_id")
        .join(kept_site, "kept_file_id")
        .filter(F.col("site") == F.col("_kept_site"))
        .select(
            "line_id", "file_id", "kept_line_id", "kept_file_id", *config.KEY_COLUMNS,
            *config.QUANTITIES, *[f"kept_{q}" for q in config.QUANTITIES],
        )
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key (nulls equal), the row that is largest by ``order`` (nulls count as smallest)."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_last")
    return df.groupBy(*keys).agg(winner).select(*keys, "_last.*").select(*df.columns)


def latest_clean_stock(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The clean stock table keeping, per key, the line of the latest-received file.

    Where first-wins cleaning keeps the earliest delivery of an item-month, this keeps the
    most recent one (ties by the larger ``line_id``), so revised exports replace the lines they
    correct. Arrival times come from ``stock_files``, which meets the lines on ``file_id``.
    """
    arrivals = files.select("file_id", "received_at")
    cleaned = clean_values(lines.select(*CLEAN_COLUMNS)).join(arrivals, "file_id", "left")
    return keep_last(cleaned, config.KEY_COLUMNS, ["received_at", "line_id"]).select(*CLEAN_COLUMNS)
