"""Plan shapes that the jobs rely on at scale, and a hot key holding a third of the lines."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import cleaning, profile
from stockroom.plans import cleaning as cleaning_jobs
from stockroom.plans import dictionary, files, kpi
from tests.conftest import data_dir
from tests.test_operators import LINES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_reduces_before_its_shuffle(spark):
    text = plan(cleaning.clean_stock(cleaning_jobs.common.lines(spark, data_dir("sf0.001"))))
    assert "partial_min" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_examples_limit_on_the_map_side(spark):
    clean = cleaning_jobs.common.clean_for_kpis(spark, data_dir("sf0.001"))
    text = plan(profile.profile_examples(profile.value_frequencies(clean, "line_id", config.STANDARD_COLUMNS)))
    assert "WindowGroupLimit" in text and "Partial" in text


QUERIES = [
    cleaning_jobs.dedup_dropped_rows, cleaning_jobs.normalize_item_codes, kpi.monthly_turnover,
    kpi.item_rotation_class, dictionary.column_cardinality,
     files.file_dedup_loss,
]


@pytest.mark.parametrize("job", QUERIES, ids=lambda j: j.__name__)
def test_no_python_in_query_plans(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_hot_key_with_a_third_of_all_lines(spark):
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            rows.append((i, 1, i, "slvarie", "VARIE", "kg", str(i % 7), "1", "2", "GENNAIO"))
        else:
            rows.append((i, 1 + i % 5, i, f"c{i % 400}", f"d{i % 3}", "pz", str(-(i % 4)), None, "1,5", "APRILE"))
    lines = spark.createDataFrame(rows, LINES).repartition(7)
    got = {r["line_id"]: r for r in cleaning.clean_stock(lines).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in LINES.split(", ")])
    pdf["key"] = pdf["code"].str.upper().str.replace(r"[^A-Z0-9]", "", regex=True) + "|" + pdf["description"] + "|" + pdf["mese_rif"]
    want = set(pdf.sort_values("line_id").drop_duplicates("key")["line_id"])
    assert set(got) == want
    assert got[0]["code"] == "SLVARIE" and got[0]["stock"] == 0.0
    dropped = cleaning.dropped_rows(lines)
    assert dropped.count() == 3000 - len(want)
    assert dropped.filter(F.col("code") == "SLVARIE").select("kept_line_id").distinct().collect()[0][0] == 0
