"""Document operators on small made-up texts, against plain Python versions and odd rows."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import license_scan, line_dedup, packing, pieces, quality_rules, simhash

SCHEMA = "doc_id long, text string, count long, rank string"


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], SCHEMA)


def test_shared_lines_go_and_the_rest_keeps_its_order(spark):
    texts = [f"Own {i}\n  SHARED line\t\n\nÉ{i}" for i in range(10)] + ["shared LINE", None, "", "rare\nrare"]
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert got[3].text == "Own 3\n\nÉ3" and (got[3].n_lines, got[3].n_dropped) == (4, 1)
    assert got[10].text == "" and got[10].n_dropped == 1
    assert (got[11].text, got[11].n_lines, got[11].n_dropped) == ("", 1, 0)
    assert got[13].text == "rare\nrare" and got[13].rank == "x"


def test_quality_rules_count_clean_and_judge(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    texts = [
        prose,
        " ".join(["a b c d e f g h"] * 5),
        f"{prose}\nHome | About | News | Contact | Help",
        " | ".join(f"item{i}" for i in range(30)),
        None,
        "",
        f"{prose}\n{prose}",
    ]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs(spark, texts)).collect()}
    assert [got[i].kept for i in range(7)] == [True, False, True, False, False, False, False]
    assert got[1].n_repeat_words == 40 and got[6].n_repeat_words == 80 and got[6].n_dup_lines == 1
    assert got[2].clean_text == prose and got[0].n_words == 40
    assert got[4].n_words == 0 and got[4].clean_text == ""
    assert quality_rules.apply_quality_rules(docs(spark, texts).limit(0)).count() == 0


def test_prose_and_markdown_stay_and_page_furniture_goes(spark):
    stay = [
        "We describe the design in detail below.", "The blog in question was closed.", "# Results", "* item one", "- [ ] buy milk", "$5", "20% off",
        "It costs $5 & up, 20% less than before.", "| a | b | c | d |", "Wow!! That was close.", "Bitte vor dem Rundgang beim Empfang anmelden und warten.", "",
        "a title of a few words", "日本語の文章です。",
    ]
    go = [
        "Home | About | News | Contact | Help", "Start > Shop > Shoes > Boots > Winter", "© 2024 Example. All rights reserved.", "Sign in", "Share on Facebook",
        "Alle Cookies akzeptieren", "Lire la suite", "BUY!! NOW!! CHEAP!!", "word*** other%%% third###", "The weather of tomorrow [...]", "Next page →", "Tutti i diritti riservati",
    ]
    lines = docs(spark, stay + go).select("doc_id", quality_rules.keep_line(F.col("text")).alias("stays"))
    got = {r.doc_id: r.stays for r in lines.collect()}
    assert [(stay + go)[i] for i in got if got[i] != (i < len(stay))] == []


def test_base_counts_equal_plain_python(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t"]
    for _ in range(150):
        words = [rng.choice(["a", "b", "c", "dé", "#*", "$5|", "x\xa0y", "<&>"]) + str(rng.randint(0, rng.choice([1, 9, 99]))) for _ in range(rng.randint(1, 90))]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t", "\r\n"]) for w in words))
    texts.append("very long text " * 40_000)

    def plain(text):
        words = [w.decode() for w in (text or "").encode().split()]
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        filled = [line for line in (text or "").split("\n") if line.encode().split()]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        return len(words), sum(map(len, words)), symbols, len(filled) - len(set(filled)), len(repeated), failed

    got = quality_rules.apply_quality_rules(docs(spark, texts)).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(texts[r.doc_id]), texts[r.doc_id][:80]
        assert not (r.base_failed and r.kept)


def test_short_texts_of_one_repeated_word(spark):
    texts = [" ".join(["ha"] * n) for n in range(1, 11)]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs(spark, texts)).collect()}
    assert [(got[i].n_words, got[i].n_repeat_words) for i in range(10)] == [(n, n if n > 8 else 0) for n in range(1, 11)]
    assert all(r.base_failed and not r.kept for r in got.values())


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40)
    prints = [int(b) for b in base]
    for b in base[:20]:
        flips = rng.choice(63, 3, replace=False)
        prints.append(int(b) ^ sum(1 << int(f) for f in flips[: rng.integers(1, 4)]))
    table = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, node long")
    links = simhash.near_links(table)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    expected = list(range(len(prints)))
    for _ in prints:
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert [roots.get(i, i) for i in range(len(prints))] == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_planned_partitions_miss_no_pair(distance):
    both = np.full((64, 64), 25.0) + np.eye(64) * 25
    for n in (100, 10**7, 10**10):
        plan = simhash.plan_partitions(n, both * n / 100, distance)
        assert sorted(b for p in plan for b in p.bits) == list(range(64))
        assert sum(p.threshold for p in plan) == distance - len(plan) + 1


def test_near_duplicates_of_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    texts = [text, text.upper(), text + " end", "another one entirely", None, "", "  \n"]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert got[1].component_id == 0 and got[3].component_id == 3
    assert got[4].fingerprint == 0 and {got[i].component_id for i in (4, 5, 6)} == {4}
    kept = simhash.keep_one_of_each(docs(spark, texts), simhash.near_duplicates(docs(spark, texts)))
    assert {0, 3, 4} <= {r.doc_id for r in kept.collect()} and kept.columns == ["doc_id", "text", "count", "rank"]


def test_packed_pieces_hold_every_id_once_without_padding(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["it's a test)..., ok", None, "", "word " * 9000, 'odd "quoted"### é» 12.5!!'] + [f"text {i} here." * i for i in range(60)]
    rows = packing.pack_documents(docs(spark, texts), path).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert all(r.doc_tokens == len(ids) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 and n <= 4096 for n in sequences.values())
    crc = packing.sequence_pieces(docs(spark, texts[:1]), path).first().ids_crc32
    assert crc == zlib.crc32(next(r.ids for r in packing.pack_documents(docs(spark, texts[:1]), path).collect()))


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, words, whole = random.Random(8), packing.TokenBytes(path), Tokenizer.from_file(path)
    letters = ["İ", "ß", "Σ", "é", "e\u0301", "क़", "ﬁ", "日", "\u0327", "'s", "1", "A", "b", "_", "-", "\xa0", " ", "\n", *".,;:!?#$%&*|"]
    texts = ["BELGESİ. x", *("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20_000))]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_piece_segmentation_is_the_best_of_all():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = pieces.PieceCoder(path)
    scores = {word: value for word, value in coder.automaton.items()}

    def total(parts):
        return sum(scores[p][2] for p in parts) if all(p in scores for p in parts) else float("-inf")

    for text in ("▁theater", "▁outcome", "▁naïve"):
        cuts = [c for n in range(len(text)) for c in combinations(range(1, len(text)), n)]
        best = max(total([text[a:b] for a, b in zip((0, *c), (*c, len(text)))]) for c in cuts)
        found = [pieces.piece_texts(path)[i].decode().replace(" ", "▁") for i in coder.segment(text.replace("▁", " "))]
        assert total(found) == pytest.approx(best)


def test_pieces_decode_to_the_same_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["plain words", "  two  spaces ", "▁ mark \x00 \x01\n日本 😀", "", None, "x" * 50_000]
    coded = docs(spark, texts).withColumn("ids", pieces.encode_pieces(F.col("text"), path))
    got = {r.doc_id: r.back for r in coded.withColumn("back", pieces.decode_pieces(F.col("ids"), path)).collect()}
    assert [got[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_licences_are_found_inside_texts(spark):
    fill = " ".join(f"w{i}" for i in range(200))
    notice = license_scan.NOTICES["MIT text"]
    changed = notice.replace("deal in", "trade with")
    texts = [f"{fill} {notice.upper()} {fill}", f"{fill}\nReleased under the MIT License.", fill, None, "", changed, "MIT"]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs(spark, texts)).collect()}
    assert {(0, "MIT text"), (1, "MIT")} <= got and not {i for i, _ in got} & {2, 3, 4, 6}
    assert license_scan.scan_licenses(docs(spark, texts), {"short": "MIT"}).count() == 0


def test_each_licence_is_told_from_its_siblings(spark):
    names = list(license_scan.NOTICES)
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = [f"Own words before. {license_scan.NOTICES[name]}. And after." for name in names]
    texts += [gnu.format(kind) for kind in ("", "Lesser ", "Affero ")] + ["Licensed under the GNU General Public License, version 2"]
    found = {}
    for r in license_scan.scan_licenses(docs(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    expected = [{name} for name in [*names, "GPL header", "LGPL header", "AGPL header", "GPL-2.0"]]
    expected[names.index("Apache-2.0 header")].add("Apache-2.0")
    assert [found.get(i) for i in range(len(texts))] == expected


def test_whole_licence_texts_are_found_with_small_changes(spark):
    fill = " ".join(f"w{i}" for i in range(900))
    names = list(license_scan.TEXTS)
    # Made-up documents: each text far inside other words, with one word changed, and the first third of it alone.
    whole = [f"{fill} {license_scan.TEXTS[n].replace('software', 'library', 1).upper()} {fill}" for n in names]
    parts = [text[: len(text) // 3] for text in license_scan.TEXTS.values()]
    conditions = f"{license_scan.NOTICES['BSD text']}: 1. ... 2. ... other materials provided with the distribution."
    third = " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products" \
        " derived from this software without specific prior written permission."
    disclaimer = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    texts = [*whole, *parts, conditions + disclaimer, conditions + third + disclaimer]
    found = {}
    for r in license_scan.scan_licenses(docs(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    clauses = [{"BSD text", "BSD-2-Clause"}, {"BSD text", "BSD-3-Clause"}]
    assert [found.get(i, set()) for i in range(len(texts))] == [*({n} for n in names), *(set() for _ in names), *clauses]


def test_documents_are_encoded_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = docs(spark, ["one two", None, "", "one two"])
    got = {r.doc_id: (r.piece_ids, r.exact) for r in pieces.encode_documents(table, path).collect()}
    assert got[0] == got[3] and len(got[0][0]) == 2
    assert got[1] == got[2] == ([], True)
