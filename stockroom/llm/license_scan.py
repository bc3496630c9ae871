"""Licence notices inside documents, found by MinHash over text windows and verified by their shingles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import bind, read

# Standard wording of common licence notices. Each is so short that a sibling (another version, Lesser or Affero) shares less
# than ``CONTAINMENT`` of its shingles.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
    " compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT short": "Licensed under the MIT License",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "GPL-2.0": "under the GNU General Public License, version 2",
    "GPL header": "modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL header": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "AGPL header": "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "ISC": "Released under the ISC License",
    "ISC short": "Licensed under the ISC License",
    "ISC text": "distribute this software for any purpose with or without fee is hereby granted, provided that the above"
    " copyright notice",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met",
    # The third clause, and the end of the second where the disclaimer follows at once.
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "BSD-2-Clause": "provided with the distribution. THIS SOFTWARE IS PROVIDED",
    "EPL-2.0": "under the terms of the Eclipse Public License 2.0",
    "EPL-2.0 short": "under the terms of the Eclipse Public License v. 2.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC0-1.0": "Licensed under CC0 1.0",
    "CC0-1.0 title": "Creative Commons CC0 1.0 Universal",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
}
# Whole licence texts, without the disclaimers that many licences share.
TEXTS = {
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
    "BSL-1.0": """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to
prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the
following:
The copyright notices in the Software and this entire statement, including the above license grant, this restriction and the following
disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless such
copies or derivative works are solely in the form of machine-executable object code generated by a source language processor.""",
    "Unlicense": """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the
software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this
software under copyright law.""",
}
SHINGLE = 5
CONTAINMENT = 0.8
CERTAINTY = 0.9999


def _window(shingles: int) -> int:
    """Window length for a template: twice the power of two that holds it, so that some window holds all of it."""
    return 2 << max(shingles - 1, 0).bit_length()


def bands_needed(containment: float, shingles: int, window: int, certainty: float = CERTAINTY) -> int:
    """Bands of one MinHash row after which a window that holds a match collides with the given certainty.

    A full window that contains the share ``containment`` of a template has at least the similarity used here.
    """
    common = containment * shingles
    similarity = common / (window + shingles - common)
    return math.ceil(math.log(1 - certainty) / math.log(1 - similarity)) if similarity < 1 else 1


def _shingle_hashes(text: Column) -> Column:
    """Hashes of the runs of ``SHINGLE`` words; words are runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1), "")

    def runs(hashed: Column) -> Column:
        starts = F.when(F.size(hashed) >= SHINGLE, F.sequence(F.lit(1), F.size(hashed) - (SHINGLE - 1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, SHINGLE)))

    hashes = bind(F.transform(words, lambda word: F.xxhash64(word)), runs)
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def _minhash(hashes: Column, band: Column) -> Column:
    return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band)))


def _windows_around(hashes: Column, width: int, anchors: set[int]) -> Column:
    """The windows of ``width`` shingles, half of it apart, that hold an anchor: ``window``, ``start``, ``shingles``."""
    half = width // 2
    places = F.filter(F.transform(hashes, lambda h, i: F.when(h.isin(anchors), i)), lambda i: i.isNotNull())
    blocks = F.transform(places, lambda i: F.floor(i / half).cast("int"))
    starts = F.filter(F.array_distinct(F.concat(blocks, F.transform(blocks, lambda b: b - 1))), lambda b: b >= 0)
    return F.transform(
        starts,
        lambda b: F.struct(
            F.lit(width).alias("window"), (b * half).alias("start"), F.slice(hashes, b * half + 1, width).alias("shingles")
        ),
    )


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES | TEXTS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find which licence notices each document holds.

    Texts are cut into overlapping windows whose length fits the notices. Windows and notices that agree in one of
    several MinHash bands are compared: a notice matches where a window holds at least 80 % of its 5-word shingles.
    Bands are as many as it takes to find 99.99 % of such windows. A window can only collide when it holds a shingle
    that is a notice's minimum in some band, so the others are passed over before any signature is computed.

    Returns a row per document and notice found: its id, ``license``, ``containment`` (the best window's share of the notice's
    shingles) and ``word``, the number of words before that window. Null, empty and short texts match nothing; repeated rows and
    null ids are reported together, once per notice. Notices of under five words cannot be found. Only built-in functions run on
    the rows, and texts are not shuffled.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(list(notices.items()), "license string, notice string")
    templates = [row for row in listed.select("license", F.array_distinct(_shingle_hashes(F.col("notice"))).alias("h")).collect() if row.h]
    if not templates:
        id_type = docs.schema[doc_id].dataType.simpleString()
        return spark.createDataFrame([], f"`{doc_id}` {id_type}, license string, containment double, word int")
    by_window: dict[int, list] = {}
    for row in templates:
        by_window.setdefault(_window(len(row.h)), []).append(row)
    bands = {w: max(bands_needed(CONTAINMENT, len(r.h), w) for r in rows) for w, rows in by_window.items()}

    signed = spark.createDataFrame(
        [(r.license, r.h, w, bands[w]) for w, rows in by_window.items() for r in rows],
        "license string, shingles array<bigint>, window int, bands int",
    ).withColumn("band", F.explode(F.sequence(F.lit(1), F.col("bands"))))
    signed = signed.withColumn("least", _minhash(F.col("shingles"), F.col("band")))
    minima = signed.withColumn("h", F.explode("shingles")).filter(F.xxhash64("h", "band") == F.col("least"))
    anchors: dict[int, set[int]] = {}
    for row in minima.select("window", "h").distinct().collect():
        anchors.setdefault(row.window, set()).add(row.h)

    every_anchor = set().union(*anchors.values())
    hashes = docs.select(F.col(doc_id).alias("__id"), _shingle_hashes(F.col(text)).alias("__h"))
    holding = hashes.filter(F.exists("__h", lambda h: h.isin(every_anchor)))
    cut = holding.select("__id", F.explode(F.concat(*[_windows_around(F.col("__h"), w, a) for w, a in anchors.items()])).alias("w")).select("__id", "w.*")
    counts = F.create_map(*[F.lit(x) for w, n in bands.items() for x in (w, n)])
    probed = cut.withColumn("band", F.explode(F.sequence(F.lit(1), counts[F.col("window")])))
    probed = probed.withColumn("least", _minhash(F.col("shingles"), F.col("band")))
    known = signed.select("license", F.col("shingles").alias("notice"), "window", "band", "least")
    share = F.size(F.array_intersect("notice", "shingles")) / F.size("notice")
    matched = probed.join(F.broadcast(known), ["window", "band", "least"]).withColumn("containment", share)
    best = matched.filter(F.col("containment") >= CONTAINMENT).groupBy("__id", "license")
    found = best.agg(F.max(F.struct("containment", (-F.col("start")).alias("before"))).alias("best"))
    return found.select(
        F.col("__id").alias(doc_id), "license", "best.containment", (-F.col("best.before")).alias("word")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return scan_licenses(read(spark, tables_dir, "documents"))
