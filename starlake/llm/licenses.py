"""License notices in documents, by MinHash bands over overlapping text windows.

A document's five-word shingles are read in windows of ``WINDOW`` shingles, one every ``STRIDE`` shingles. A window's
bands are its least and its greatest shingle hash, two minimum hashes under opposite orders. The
notices are indexed by the bands of all their windows, so a notice that a text repeats without a
change in some window is retrieved for certain. Notices too short for that are indexed by each shingle,
a window of one. Retrieved notices are verified by the share of their shingles that the text holds.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.llm.quality import let, window_hashes, words_of

SHINGLE_WORDS = 5
WINDOW, STRIDE = 4, 2

#: Short references to licenses, as documents and projects word them.
REFERENCES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}
#: Licenses looked for by their SPDX line.
SPDX = (
    "AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC0-1.0 EPL-2.0 GPL-2.0-only GPL-2.0-or-later "
    "GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib"
).split()


def standard_notices() -> dict[str, str]:
    """Texts to look for by name: references, SPDX lines ("MIT-spdx"), and the publishers' whole texts and file headers."""
    folder = resources.files("starlake.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}
    spdx = {f"{name}-spdx": f"SPDX-License-Identifier: {name}" for name in SPDX}
    return REFERENCES | spdx | {name if name.endswith("-header") else f"{name}-text": text for name, text in texts.items()}


def notices(spark: SparkSession) -> DataFrame:
    """The standard notices as (notice, text)."""
    return spark.createDataFrame(list(standard_notices().items()), "notice string, text string")


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation at their ends."""
    return words_of(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\x20\x09-\x0D]+(?=[\x20\x09-\x0D]|$)", ""))


def notice_hashes(words: Column) -> Column:
    """Hashes of a notice's five-word shingles; a shorter notice is its own only shingle."""
    whole = [F.when(F.size(words) == n, window_hashes(words, n)) for n in range(1, SHINGLE_WORDS)]
    return F.coalesce(*whole, window_hashes(words, SHINGLE_WORDS))


def _bands(hashes: Column, stride: int) -> Column:
    """The least and the greatest hash of each window, one window every ``stride`` shingles."""
    one = lambda i: [F.get(hashes, i + k) for k in range(WINDOW)]
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW, F.lit(stride))
    both = F.flatten(F.transform(starts, lambda i: F.array(F.least(*one(i)), F.greatest(*one(i)))))
    return F.when(F.size(hashes) < WINDOW, F.array().cast("array<bigint>")).otherwise(both)


def license_notices(docs: DataFrame, templates: DataFrame, threshold: float = 0.8, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, notice, containment) for each notice of ``templates`` that a whole text holds.

    containment is the share of the notice's five-word shingles found in the text; a notice under five words is
    found as a whole. ``templates`` is a library of notices (notice, text) of at most a few thousand rows; those
    without words match nothing. Repeated rows report a notice once.
    """
    whole = WINDOW + STRIDE - 1
    read = templates.where("text is not null").select("notice", plain_words(F.col("text")).alias("words"))
    shingled = read.select("notice", F.size("words").alias("n"), notice_hashes(F.col("words")).alias("run")).where("n > 0")
    keys = F.when(F.size("run") < whole, F.col("run")).otherwise(_bands(F.col("run"), 1))
    index = shingled.select("notice", "n", F.array_distinct("run").alias("own"), F.array_distinct(keys).alias("keys"), (F.size("run") < whole).alias("short")).collect()
    short, long_ones = ([x for r in index if r["short"] == s and r["n"] >= SHINGLE_WORDS for x in r["keys"]] for s in (True, False))
    brief = {n: [x for r in index if r["n"] == n for x in r["keys"]] for n in sorted({r["n"] for r in index}) if n < SHINGLE_WORDS}

    def among(hashes: Column, known: list[int]) -> Column:
        return F.filter(hashes, lambda x: x.isin(known))

    def shingles(words: Column) -> Column:
        found = [among(window_hashes(words, n), own) for n, own in brief.items()]
        return F.struct(window_hashes(words, SHINGLE_WORDS).alias("run"), F.concat(F.array().cast("array<bigint>"), *found).alias("brief"))

    def retrieve(text: Column) -> Column:
        hits = F.concat(among(text["run"], short), among(_bands(text["run"], STRIDE), long_ones), text["brief"])
        return F.struct(F.concat(text["run"], text["brief"]).alias("hashes"), F.array_distinct(hits).alias("keys"))

    found = docs.select(F.col(id_col), let(let(plain_words(F.coalesce(text_col, F.lit(""))), shingles), retrieve).alias("f")).where("size(f.keys) > 0")
    rows = [(key, r["notice"], r["own"]) for r in index for key in r["keys"]]
    library = docs.sparkSession.createDataFrame(rows, "key bigint, notice string, own array<bigint>")
    retrieved = found.select(id_col, "f.hashes", F.explode("f.keys").alias("key")).join(F.broadcast(library), "key")
    share = F.size(F.array_intersect("own", "hashes")) / F.size("own")
    return retrieved.withColumn("containment", share).where(F.col("containment") >= threshold).select(id_col, "notice", "containment").distinct()
