"""The corpus stages, each on its own and in a row, over documents made up for the tests."""

import random

import corpus_pipeline
from stockroom.llm.common import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words=120):
    return ". ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(words // 12)) + "."


def write_tables(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("vileword" in (t or ""))) for i, t in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return read(spark, folder, "documents")


def test_near_dedup_keeps_different_texts_and_one_of_each_copy(spark, out_dir):
    rng = random.Random(1)
    a, b, c, d = (prose(rng) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, a.upper()), (None, c), (None, c), (4, d), (4, d), (None, d), (5, None), (6, "")]
    docs = write_tables(spark, out_dir, rows)
    got = corpus_pipeline.near_dedup(spark, docs, out_dir)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([(1, a), (1, b), (None, c), (4, d), (5, None)], key=str)


def test_filters_and_line_dedup_keep_the_columns(spark, out_dir):
    rng = random.Random(2)
    good = [prose(rng) for _ in range(12)]
    rows = [(i, f"{t}\nShared footer of the site.\nSign in") for i, t in enumerate(good)] + [(90, "too short"), (91, None)]
    docs = write_tables(spark, out_dir, rows)
    clean = corpus_pipeline.quality_rules(spark, docs, out_dir)
    assert {r.doc_id: r.text for r in clean.collect()} == {i: f"{t}\nShared footer of the site." for i, t in enumerate(good)}
    own = corpus_pipeline.line_dedup(spark, clean, out_dir)
    assert own.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in own.collect()} == {i: (t, len(t)) for i, t in enumerate(good)}


def test_all_stages_in_a_row(spark, out_dir):
    rng = random.Random(3)
    rows = [(i, prose(rng)) for i in range(160)]
    rows += [(i, prose(rng).replace("w1", "vileword ")) for i in range(200, 280)]
    rows += [(500, rows[5][1]), (501, rows[5][1])]
    write_tables(spark, out_dir, rows)
    pieces = corpus_pipeline.run(spark, out_dir).collect()
    left = {r.doc_id for r in pieces}
    assert len(left & set(range(160))) >= 150 and not left & {500, 501}
    assert len(left & set(range(200, 280))) <= 8
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "toxicity", "line dedup", "near dedup", "packing"]
