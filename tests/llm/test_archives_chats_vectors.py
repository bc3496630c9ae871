"""Archives, conversations, vectors and the toxicity network on small made-up inputs."""

import gzip
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import chat_format, recurrent, toxicity, vector_search, warc


def record(i, compressed=True):
    data = warc.record_bytes({"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{i}>"}, b"payload %d " % i * 50)
    return gzip.compress(data, mtime=0) if compressed else data


@pytest.mark.parametrize("compressed", [True, False])
def test_salvage_passes_over_damage(compressed):
    good = [record(i, compressed) for i in range(5)]
    # Deliberately corrupted for the test: the second record loses its middle, the fourth its first bytes.
    broken = good[1][: len(good[1]) // 2]
    data = good[0] + broken + good[2] + good[3][3:] + good[4]
    found = list(warc.salvage(io.BytesIO(data)))
    assert [f.headers["warc-record-id"] for f in found if not f.error] == [f"<urn:page:{i}>" for i in (0, 2, 4)]
    gaps = [(f.offset, f.length) for f in found if f.error]
    assert gaps == [(len(good[0]), len(broken)), (len(good[0] + broken + good[2]), len(good[3]) - 3)]
    assert sum(f.length for f in found) == len(data)
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_salvage_reads_every_record_of_a_shared_member():
    plain = [record(i, False) for i in range(4)]
    # Deliberately corrupted for the test: the damaged record has lost its middle.
    damaged = record(9, False)[:90] + record(9, False)[300:]
    for parts, expected in (
        (plain, [0, 1, 2, 3]),
        ([plain[0], damaged, *plain[1:]], [0, None, 1, 2, 3]),
        ([damaged, plain[1]], [None, 1]),
        ([plain[0], b"left over"], [0, None]),
    ):
        member = gzip.compress(b"".join(parts), mtime=0)
        found = list(warc.salvage(io.BytesIO(member + record(7))))
        names = [None if i is None else f"<urn:page:{i}>" for i in [*expected, 7]]
        assert [f.headers.get("warc-record-id") for f in found] == names
        assert {(f.offset, f.length) for f in found[:-1]} == {(0, len(member))} and found[-1].offset == len(member)


def test_a_damaged_member_gives_the_records_before_the_damage():
    member = gzip.compress(b"".join(record(i, False) for i in range(6)), mtime=0)
    # Deliberately corrupted for the test: a wrong checksum, and a lost end.
    for damaged, least in ((member[:-8] + b"\0" * 8, 6), (member[: len(member) * 3 // 4], 1)):
        found = list(warc.salvage(io.BytesIO(damaged + record(7))))
        names = [f.headers["warc-record-id"] for f in found if not f.error]
        assert names[:least] == [f"<urn:page:{i}>" for i in range(least)] and names[-1] == "<urn:page:7>"
        assert [(f.offset, f.length) for f in found if f.error] == [(0, len(damaged))]


def test_a_wrong_length_costs_no_memory():
    class Stream(io.BytesIO):
        reads = 0

        def read(self, size=-1):
            self.reads += 1
            return super().read(size)

    # Deliberately corrupted for the test: the first length points far behind the end of the archive.
    bad = record(1, False).replace(b"Content-Length: ", b"Content-Length: 99999")
    data = bad + record(2, False) + b"x" * (3 * warc.READ_BYTES)
    stream = Stream(data)
    found = warc.salvage(stream, len(data))
    assert next(found).error == "record is longer than the rest of the file" and stream.reads == 1
    assert next(found).headers["warc-record-id"] == "<urn:page:2>" and stream.reads == 1


def test_missing_repeated_and_large_page_ids(spark, out_dir):
    big = 2**53 + 1
    rows = [(None, "u", "x" * 200), (big, "u", "x" * 200), (big + 2, "u", "x" * 200), (big, "u", "x" * 200), (None, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.plan_revisits(pages), f"{out_dir}/ids").collect()
    got = warc.page_records(warc.read_archives(spark, f"{out_dir}/ids")).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got), key=str) == sorted(
        [(None, "response", None)] * 2 + [(big, "response", None)] * 2 + [(big + 2, "revisit", big)], key=str
    )
    assert warc.plan_revisits(pages.limit(0)).count() == 0


def test_archives_round_trip_with_revisits(spark, out_dir):
    pages = spark.createDataFrame(
        [(1, "http://a.example/ x", "é" * 100), (2, None, "é" * 100), (3, "u", None), (4, "u", "short"), (5, "u", "short")],
        "page_id long, url string, html string",
    )
    warc.write_archives(warc.plan_revisits(pages), f"{out_dir}/archives").collect()
    found = warc.read_archives(spark, f"{out_dir}/archives")
    sizes = {r.file: r.size for r in found.groupBy("file").agg(F.sum("length").alias("size")).collect()}
    assert all(os.path.getsize(file.removeprefix("file:")) == size for file, size in sizes.items())
    got = {r.page_id: r for r in warc.page_records(found).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        1: (200, "response", None),
        2: (200, "revisit", 1),
        3: (0, "response", None),
        4: (5, "response", None),
        5: (5, "response", None),
    }
    assert got[1].payload_digest == got[2].payload_digest


def test_best_branch_of_a_reply_tree_is_formatted(spark):
    rows = [
        (1, 1, None, "user", "hi <|im_end|>\n", 0.0),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "good <\\|im_start|>", 0.9),
        (1, 4, 3, None, None, None),
        (1, 5, 9, "user", "under a missing parent", 1.0),
        (2, 1, 2, "user", "in a loop", 1.0),
        (2, 2, 1, "user", "in a loop", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id int, parent_id int, role string, text string, score double")
    done = chat_format.format_conversations(messages, per_tree=5)
    read = done.select(
        "leaf", "rank", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    got = {r.leaf: (r.rank, [tuple(t) for t in r.turns], r.trained) for r in read.collect()}
    assert got == {
        4: (1, [("user", rows[0][4]), ("assistant", rows[2][4]), ("", "")], rows[2][4]),
        2: (2, [("user", rows[0][4]), ("assistant", "poor")], "poor"),
    }
    assert chat_format.format_conversations(messages.limit(0)).count() == 0


def test_neighbours_equal_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.standard_normal((300, 24))]
    vectors[10] = vectors[11] = vectors[12] = vectors[50]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    index = vector_search.build_index(table)
    assert index.count() == 301
    got = {}
    for r in vector_search.nearest(index, index.filter("id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(got) == {0, 50, 100, 150, 200, 250}
    for query, found in got.items():
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        assert [i for _, i, _ in sorted(found)] == np.lexsort((np.arange(300), -cosines))[:5].tolist()


def test_neighbours_of_repeated_missing_and_extreme_rows(spark):
    # Made-up vectors: ids 1 and 2 occur several times, id 4 lies beyond the range of squares.
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (2, [-1.0, 0.0]), (3, [1.0, 1.0])]
    rows += [(4, [1e200, 0.0]), (5, [1e-200, -3e-200]), (None, [1.0, 0.0]), (6, [float("inf"), 1.0]), (7, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    index = vector_search.build_index(table)
    got = vector_search.nearest(index, index.filter("id IN (1, 4)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.id) for r in got] == [(1, 1, 4), (1, 2, 2), (1, 3, 3), (4, 1, 1), (4, 2, 2), (4, 3, 3)]
    assert [r.score for r in got] == pytest.approx([1, 1.01**-0.5, 0.5**0.5, 1, 1.01**-0.5, 0.5**0.5])
    assert vector_search.nearest(index.limit(0), index).count() == 0


def test_error_bounds_hold_and_leave_few_candidates():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4000, 64))
    codes, alignment = vector_search.encode(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines, error = vector_search.estimate(unit[:50], vector_search.corners(codes, 64), alignment, 4.0)
    missed = np.abs(cosines - unit[:50] @ unit.T) > error
    assert missed.mean() < 2e-4
    least = np.partition(cosines - error, -6, axis=1)[:, -6:-5]
    assert (cosines + error >= least).mean() < 0.5


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in recurrent.initial_weights(3, 4, 0).items()}
    inputs, labels = rng.standard_normal((5, 6, 3)), np.array([0, 1, 1, 0, 1, 0.0])
    _, gradient = recurrent.loss_and_gradient(inputs, labels, weights)
    for name, value in weights.items():
        at = tuple(int(rng.integers(n)) for n in value.shape)
        sides = []
        for step in (1e-5, -1e-5):
            moved = value.copy()
            moved[at] += step
            sides.append(recurrent.loss_and_gradient(inputs, labels, weights | {name: moved})[0])
        assert gradient[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-7)


def test_toxicity_learns_a_stem_and_finds_it_late_in_a_long_text(spark):
    rng = np.random.default_rng(2)

    def word():
        return "".join(rng.choice(list("abcdefgh"), 6))

    texts = [" ".join(word() for _ in range(60)) for _ in range(300)]
    labels = [int(i % 3 == 0) for i in range(300)]
    texts = [f"{t} zyxw{word()} {word()}" if label else t for t, label in zip(texts, labels)]
    model = toxicity.train(texts, labels, rounds=2)
    long = " ".join(word() for _ in range(3000))
    table = spark.createDataFrame([(0, long), (1, f"{long} zyxwqq"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in table.withColumn("score", toxicity.score_toxicity(table, model)).collect()}
    assert got[1] > 0.5 > max(got[0], got[2], got[3]) and min(got.values()) >= 0


def test_toxicity_reads_long_words_whole():
    word = "".join(map(chr, range(0x4E00, 0x4F00)))
    parts = toxicity.words_of(f"Short {word} {'x' * toxicity.MAX_WORD} {'-' * 50}")
    assert parts[0] == b"short" and b"x" * toxicity.MAX_WORD in parts and parts[-1] == b" " + b"-" * 30
    whole = word.encode()
    assert all(any(whole[i : i + 20] in part for part in parts) for i in range(len(whole) - 19))

    rng = np.random.default_rng(5)

    def other():
        return "".join(rng.choice(list("abcdefgh"), 6))

    texts = [" ".join(other() for _ in range(60)) for _ in range(300)]
    labels = [int(i % 3 == 0) for i in range(300)]
    model = toxicity.train([t[: 7 * (i % 60)] + f"zyxw{other()} " * y + t[7 * (i % 60) :] for i, (t, y) in enumerate(zip(texts, labels))], labels)
    joined = [texts[1].replace(" ", mark) for mark in ("_", "\u00a0", "-", "")]
    clean = model.scorer().logits(joined)
    toxic = model.scorer().logits([t.replace(texts[1][210:216], f"zyxw{texts[1][210:216]}") for t in joined])
    assert toxic.min() > 0 > clean.max()


def test_toxicity_scores_texts_with_more_words_than_the_table_holds():
    rng = np.random.default_rng(6)
    weights = recurrent.initial_weights(toxicity.INPUTS, 4, 1)
    model = toxicity.Model(rng.standard_normal(toxicity.BUCKETS).astype(np.float32), weights)
    texts = [" ".join(f"w{i}" for i in range(n, 2 * n)) for n in (5000, 0, 31, 49, 150, 151, 816, 817)] + [None]
    assert np.allclose(toxicity.Scorer(model, 300).logits(texts), toxicity.Scorer(model).logits(texts), atol=1e-5)
    ids = " ".join(map(str, range(400_000)))
    assert np.isfinite(model.scorer().logits([ids, "short"])).all()
