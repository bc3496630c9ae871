"""Report jobs: the numbers behind the charts, and the whole reporting chain in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import coverage, kpi, profile, quality, sheets
from stockroom.operators.relational import global_rank
from stockroom.operators.cleaning import blank_code_as_null, clean_stock
from stockroom.plans import common
from stockroom.plans.kpi import KPI_COLUMNS, kpi_tables
from stockroom.plans.quality import null_counts, preview
from stockroom.plans.sheets import clean_integrated, integrated_rows
from stockroom.sources import job_output_dir, read_dataset, read_table, write_csv, write_dataset, write_tables
from stockroom.sources.sinks import staged
from stockroom.sources.tables import CLEAN_STOCK, INTEGRATED_CLEAN_ORDERED

CHART_SCHEMA = "chart string, series string, x string, x_ord int, y double"


def _point(chart: str, series: str, x, x_ord, y) -> F.Column:
    return F.struct(
        F.lit(chart).alias("chart"),
        F.lit(series).alias("series"),
        x.alias("x"),
        x_ord.cast("int").alias("x_ord"),
        y.cast("double").alias("y"),
    )


def chart_points(comparison: DataFrame, monthly: DataFrame, stock_classes: DataFrame, rotation: DataFrame) -> DataFrame:
    """One row per chart point, from the comparison, monthly KPIs and both class distributions."""
    ranked = global_rank(comparison, [F.col("file")], "_ord")
    x, o = F.col("file"), F.col("_ord")
    per_file = [
        _point("rows", "raw", x, o, F.col("righe_raw")),
        _point("rows", "clean", x, o, F.col("righe_clean")),
        _point("nulls", "raw", x, o, F.col("valori_nulli_raw")),
        _point("nulls", "clean", x, o, F.col("valori_nulli_clean")),
        *[_point("dups_negs", s, x, o, F.col(s)) for s in ["duplicati_raw", "duplicati_clean", "negativi_raw", "negativi_clean"]],
    ]
    files = ranked.select(F.explode(F.array(*per_file)).alias("p"))
    months = monthly.select(
        F.explode(
            F.array(
                _point("turnover", "turnover_annuo", F.col("mese_rif"), F.col("mese_n"), F.col("turnover_annuo")),
                F.when(F.col("DIO").isNotNull(), _point("dio", "DIO", F.col("mese_rif"), F.col("mese_n"), F.col("DIO"))),
            )
        ).alias("p")
    ).filter(F.col("p").isNotNull())
    stock_rank = F.row_number().over(Window.orderBy(F.desc("conteggio"), F.asc("classe")))
    stock = stock_classes.select(_point("stock_class", "conteggio", F.col("classe"), stock_rank, F.col("conteggio")).alias("p"))
    rot = rotation.select(_point("rotation_class", "conteggio", F.col("classe_rot"), F.col("ordine"), F.col("conteggio")).alias("p"))
    return files.unionByName(months).unionByName(stock).unionByName(rot).select("p.*")


def chart_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gather the chart numbers into one long table; write and return it."""
    comparison = sheets.compare_stages(
        sheets.file_stats(common.sheet_files(spark, tables_dir), common.sheet_rows(spark, tables_dir))
    )
    path = job_output_dir(spark, "chart_series", tables_dir, out_dir)
    with staged(kpi.line_measures(common.clean_for_kpis(spark, tables_dir, KPI_COLUMNS)), out_dir) as measures:
        tables = kpi_tables(measures)
        points = chart_points(comparison, tables["monthly"], tables["over_understock"], tables["rotazione_classi"])
        points.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def number_arrivals(clean: DataFrame) -> DataFrame:
    """Replace ``arrival`` by one number in the same order: the place of the row's file, then its row number.

    Smallest numbers per value are found by hashing; smallest structs would take a sort of all values.
    """
    received, file_id = F.col("arrival.received_at"), F.col("arrival.file_id")
    files = clean.select(received.alias("_at"), file_id.alias("_file")).distinct()  # one row per file
    places = files.withColumn("_place", F.row_number().over(Window.orderBy("_at", "_file")).cast("long"))
    number = F.col("_place") * 2**33 + F.coalesce("arrival.row_no", F.lit(-(2**32)))
    numbered = clean.join(places, received.eqNullSafe(F.col("_at")) & file_id.eqNullSafe(F.col("_file")))
    return numbered.withColumn("arrival", number).select(*clean.columns)


def full_report_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, sources: str = "all"
) -> DataFrame:
    """Run the reporting chain in order and return one row per published table with its rows.

    Integration stacks the exported lines and the conformed prepared sheets; cleaning keeps the
    first row per key by arrival (``sources="all"``, the default) or cleans the exported lines
    only (``sources="exports"``, the standard clean table). The quality report, KPIs and data
    dictionary run on that clean table, then the pre/post comparison on the sheets. Each step
    reads what the previous step wrote, so no step re-runs the whole lineage.
    """
    if sources not in ("all", "exports"):
        raise ValueError("sources must be 'all' or 'exports'")
    root = job_output_dir(spark, f"full_report_{sources}", tables_dir, out_dir)
    notes = read_table(spark, tables_dir, "column_notes")

    integrated_path = f"{root}/integrated_raw"
    integrated_rows(spark, tables_dir).write.mode("overwrite").parquet(integrated_path)
    integrated = spark.read.parquet(integrated_path)

    clean_path = f"{root}/clean_stock"
    if sources == "all":
        raw = integrated
        write_dataset(clean_integrated(integrated, keep_arrival=True), clean_path)
        clean = read_dataset(spark, clean_path, INTEGRATED_CLEAN_ORDERED)
        order = "arrival"
    else:
        raw = common.lines(spark, tables_dir)
        write_dataset(clean_stock(raw), clean_path)
        clean = read_dataset(spark, clean_path, CLEAN_STOCK)
        order = "line_id"

    summary = quality.qa_summary(quality.qa_counts(raw), quality.qa_counts(clean))
    write_csv(summary, f"{root}/quality/qa_summary_csv")
    write_tables(
        {
            "month_coverage": coverage.month_coverage(clean),
            "null_counts": null_counts(clean),
            "preview": preview(clean, order=order),
        },
        f"{root}/quality",
    )
    kclean = blank_code_as_null(clean)
    measure_order = "line_id" if order == "line_id" else None
    with staged(kpi.line_measures(kclean, order=measure_order), out_dir) as measures:
        write_tables(kpi_tables(measures), f"{root}/kpi")
    profiled = number_arrivals(kclean) if order == "arrival" else kclean
    with staged(profile.digest_frequencies(profiled, order, config.STANDARD_COLUMNS), out_dir) as freq:
        dictionary = profile.data_dictionary(kclean, order, notes, config.STANDARD_COLUMNS, freq=freq)
        write_tables({"dictionary": dictionary}, f"{root}/dictionary")
    stats = sheets.file_stats(common.sheet_files(spark, tables_dir), common.sheet_rows(spark, tables_dir))
    write_tables({"comparison": sheets.compare_stages(stats)}, f"{root}/comparison")

    steps = [
        (1, "integration", "integrated_raw", integrated_path, "parquet"),
        (2, "cleaning", "clean_stock", clean_path, "parquet"),
        (3, "quality", "qa_summary", f"{root}/quality/qa_summary_csv", "csv"),
        (3, "quality", "month_coverage", f"{root}/quality/month_coverage", "parquet"),
        (3, "quality", "null_counts", f"{root}/quality/null_counts", "parquet"),
        (3, "quality", "preview", f"{root}/quality/preview", "parquet"),
        *[(4, "kpi", t, f"{root}/kpi/{t}", "parquet") for t in ["turnover", "DIO", "over_understock", "rotazione_classi", "period_turnover", "mean_dio"]],
        (5, "dictionary", "dictionary", f"{root}/dictionary/dictionary", "parquet"),
        (6, "comparison", "comparison", f"{root}/comparison/comparison", "parquet"),
    ]
    counted = []
    for step, stage, table, path, fmt in steps:
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        counted.append(
            reader.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(step).alias("step"), F.lit(stage).alias("stage"), F.lit(table).alias("table"),
                F.lit(path).alias("path"), "rows",
            )
        )
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out
