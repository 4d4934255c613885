"""Find licence notices in texts with DataFrame functions only.

Texts become five-word shingles, and these overlapping windows of four shingles, two apart. A
window's 16 MinHash values, each a band of its own, are the smallest and the largest shingle hash
in eight orders: by the hash without its first 0, 6, ... 42 bits. A notice of one shingle is a
quarter of the window around it, so in every order it is an extreme with a probability of a half,
and the two share a band with a probability of 1 - (1/2)^8, over 99%; longer notices fill their
windows and miss far less. Windows that share a band with a window of a notice are verified: the
notice's shingles must be found in place, among them one that tells it from each similar notice of
another licence, such as the next version's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW = 4
STEP = 2
SHIFTS = range(0, 48, 6)
#: Shingles of one notice may be this much out of place, for words put in or left out.
SLACK = 16

#: Licence id, name, version and date of the GNU licences.
GNU = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Wording of common licence notices, and of the titles of full licence texts: (licence id, text).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "You may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    # The clauses that follow tell which BSD licence it is.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _id, _name, _version, _date in GNU:
    NOTICES += [
        (_id, f"This work is licensed under the GNU {_name} Public License, version {_version}."),
        (_id, f"Licensed under the GNU {_name} Public License, version {_version}."),
        (_id, f"under the terms of the GNU {_name} Public License version {_version} as published by"),
        (
            _id,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License",
        ),
        (_id, f"GNU {_name} Public License Version {_version}, {_date}"),
    ]
for _short, _name in CREATIVE_COMMONS.items():
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"Creative Commons {_name} {_version} {_area}"),
        ]


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(rows: DataFrame, keep: list[str], step: int) -> DataFrame:
    """One row per window: ``keep``, its first shingle's number ``at``, and its shingles v0 to v3.

    A text of fewer than five words is one shingle.
    """
    rows = rows.select(*keep, _word_hashes(F.col("text")).alias("words")).filter(F.size("words") > 0)
    words = F.col("words")
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    rows = rows.select(
        *keep,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(SHINGLE_WORDS)])).alias("shingles"),
    )
    shingles = F.col("shingles")
    starts = F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(step))
    window = F.transform(
        starts, lambda i: F.struct(i.alias("at"), *[F.get(shingles, i + n).alias(f"v{n}") for n in range(WINDOW)])
    )
    return rows.select(*keep, F.inline(window))


def _bands() -> list[Column]:
    """MinHash values of a window."""
    orders = [[F.shiftleft(f"v{n}", shift) for n in range(WINDOW)] for shift in SHIFTS]
    return [extreme(*values) for values in orders for extreme in (F.least, F.greatest)]


def _telling(own: dict[int, set[int]], licences: dict[int, str]) -> dict[int, dict[int, list[int]]]:
    """By notice and shingle: the similar notices of other licences that lack the shingle."""
    found = {}
    for notice, shingles in own.items():
        rivals = [
            other for other, theirs in own.items()
            if licences[other] != licences[notice] and len(shingles) <= 2 * len(shingles & theirs) < 2 * len(shingles)
        ]
        found[notice] = {s: [other for other in rivals if s not in own[other]] for s in shingles}
    return found


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least_share: float = 0.8) -> DataFrame:
    """(doc_id, licence, share, near_word) for every licence whose notice a text holds.

    ``share`` is the best part of a notice's shingles found in place, at least ``least_share``;
    a notice that differs from another licence's in a few words needs some of these words.
    ``near_word`` is about where the first such notice starts. ``notices`` is a short list of
    (licence, text) given by the caller. Null and empty texts hold none, repeated rows are
    reported once, a null doc_id stays null, and other columns are ignored.
    """
    spark = docs.sparkSession
    known = [(i, licence, text) for i, (licence, text) in enumerate(notices or NOTICES)]
    templates = _windows(spark.createDataFrame(known, "notice int, licence string, text string"), ["notice", "licence"], 1)
    templates = templates.select("*", F.array(*_bands()).alias("bands")).collect()
    keys = [sorted({t.bands[b] for t in templates}) for b in range(2 * len(SHIFTS))]
    own = {n: {t.v0 for t in templates if t.notice == n} for n, _, _ in known}
    telling = _telling(own, {n: licence for n, licence, _ in known})
    rivals = {n: len({other for others in by_shingle.values() for other in others}) for n, by_shingle in telling.items()}
    parts = [(t.v0, t.notice, t.licence, t.at, len(own[t.notice]), telling[t.notice][t.v0], rivals[t.notice]) for t in templates]
    schema = "shingle long, notice int, licence string, place int, n_shingles int, tells array<int>, n_rivals int"
    parts = spark.createDataFrame(parts, schema)

    shares_band = reduce(Column.__or__, [band.isin(values) for band, values in zip(_bands(), keys)])
    near = _windows(docs, ["doc_id"], STEP).filter(shares_band)
    shingle = F.posexplode(F.array(*[f"v{n}" for n in range(WINDOW)])).alias("n", "shingle")
    found = near.select("doc_id", "at", shingle).join(parts, "shingle")
    start = F.col("at") + F.col("n") - F.col("place")
    grids = F.array(*[F.floor((start + half) / (2 * SLACK)) * 2 + F.lit(half > 0).cast("int") for half in (0, SLACK)])
    found = found.select("doc_id", "notice", "licence", "n_shingles", "tells", "n_rivals", "shingle", start.alias("start"), F.explode(grids).alias("near"))
    share = F.count_distinct("shingle") / F.first("n_shingles")
    told = F.size(F.array_distinct(F.flatten(F.collect_set("tells")))) == F.first("n_rivals")
    by_notice = found.groupBy("doc_id", "notice", "licence", "near").agg(
        share.alias("share"), told.alias("told"), F.min("start").alias("start")
    )
    by_notice = by_notice.filter((F.col("share") >= least_share) & F.col("told"))
    return by_notice.groupBy("doc_id", "licence").agg(
        F.max("share").alias("share"), F.greatest(F.min("start"), F.lit(0)).alias("near_word")
    )
