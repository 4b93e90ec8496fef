"""License scans: documents that carry a known license notice, found by Spark expressions alone.

Overlapping windows of five words slide over each text. The minhashes of a window's
three-word shingles retrieve the notices that have a window with an equal one. A
notice with five words in a row unchanged is always retrieved, and edited ones
likely are. A notice then counts when enough of its shingles stand together in the text, and
all those that tell it from a similar notice of another license, such as its version.
Notices of three or four words count when all their shingles are there.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primeledger.llm.quality import bind


def _gnu(name: str, short: str, version: str, title: str) -> tuple[str, ...]:
    """The usual notices of one version of a GNU license."""
    license = f"GNU {name} Public License"
    published = f"under the terms of the {license} as published by the Free Software Foundation"
    major = version.removesuffix(".0")
    return (f"licensed under the {license}, version {major}", f"released under the {license}, version {major}",
            f"under the terms of the {license}, version {major}", f"under the terms of the {license} v{major}",
            f"licensed under the {license} v{major}", f"{published}, either version {major}",
            f"{published}, version {major}", f"{license} {title}", f"licensed under the {short}v{major}",
            f"licensed under {short}-{version}", f"SPDX-License-Identifier: {short}-{version}")


def _creative(code: str, name: str, version: str) -> tuple[str, ...]:
    """The usual notices of one version of a Creative Commons license."""
    return (f"Licensed under CC {code} {version}", f"Creative Commons {name} {version}",
            f"SPDX-License-Identifier: CC-{code}-{version}", f"creativecommons.org/licenses/{code}/{version}")


def _named(name: str, *codes: str) -> tuple[str, ...]:
    """The usual sentences that name a license."""
    return (*(f"{verb} under the {name} License" for verb in ("Released", "Licensed", "Distributed", "Available")),
            *(f"SPDX-License-Identifier: {code}" for code in codes))


# License identifiers with their usual notices.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General", "AGPL", "3.0", "Version 3, 19 November 2007"),
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "Released under the Apache License, Version 2.0", *_named("Apache 2.0", "Apache-2.0")),
    "BSD-2-Clause": (*_named("BSD 2-Clause", "BSD-2-Clause"), *_named("Simplified BSD"),
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "BSD-3-Clause": (*_named("BSD 3-Clause", "BSD-3-Clause"), *_named("New BSD"),
                     "nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "SPDX-License-Identifier: BSL-1.0"),
    **{f"CC-{code}-{version}": _creative(code, name, version) for version in ("2.0", "2.5", "3.0", "4.0") for code, name in (
        ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-SA", "Attribution-ShareAlike"))},
    "CC0-1.0": ("CC0 1.0 Universal", "Licensed under CC0 1.0", "Released under CC0 1.0", "SPDX-License-Identifier: CC0-1.0",
                "creativecommons.org/publicdomain/zero/1.0"),
    "EPL-2.0": ("under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v. 2.0",
                "SPDX-License-Identifier: EPL-2.0"),
    "GPL-2.0": _gnu("General", "GPL", "2.0", "Version 2, June 1991"),
    "GPL-3.0": _gnu("General", "GPL", "3.0", "Version 3, 29 June 2007"),
    "ISC": (*_named("ISC", "ISC"), "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice"),
    "LGPL-2.1": _gnu("Lesser General", "LGPL", "2.1", "Version 2.1, February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "LGPL", "3.0", "Version 3, 29 June 2007"),
    "MIT": (*_named("MIT", "MIT"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0",
                "SPDX-License-Identifier: MPL-2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain", *_named("Unlicense", "Unlicense")),
}
#: Notices that also stand in the text of another license, and which one: where that is found, they say nothing.
SHARED = {"Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD-3-Clause"}
BANDS = 2
#: Share of a notice's shingles that a text must contain, within so many times the notice's length.
CONTAINED, STRETCH = 0.8, 2


def _shingles(text: Column) -> Column:
    """Hashes of every three words in a row, in lower case and without punctuation."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return bind(words, lambda w: F.zip_with(
        F.zip_with(w, _later(w, 1), lambda a, b: F.xxhash64(a, b)), _later(w, 2),
        lambda h, c: F.when(c.isNotNull(), F.xxhash64(h, c))))


def _later(items: Column, by: int) -> Column:
    """The array from a later item on; ``zip_with`` fills its end with nulls."""
    return F.slice(items, F.lit(1 + by), F.size(items))


def _windows(shingles: Column, band: int) -> Column:
    """The minhash of every three shingles in a row, so of five words."""
    hashes = F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))) if band else shingles
    return bind(hashes, lambda h: F.zip_with(
        F.zip_with(h, _later(h, 1), lambda a, b: F.least(a, b)), _later(h, 2),
        lambda a, b: F.when(b.isNotNull(), F.least(a, b))))


def _known(docs: DataFrame, notices: dict[str, tuple[str, ...]]) -> list[dict]:
    """The notices' own hashes, computed once by the same expressions as the texts'."""
    text = F.col("notice.text")
    pairs = [F.struct(F.lit(name).alias("license"), F.lit(t).alias("text"), F.lit(SHARED.get(t)).cast("string").alias("unless"))
             for name, texts in notices.items() for t in texts]
    known = [r.asDict() for r in docs.sparkSession.range(1).select(F.explode(F.array(*pairs)).alias("notice")).select(
        "notice.license", "notice.unless", F.array_distinct(F.array_compact(_shingles(text))).alias("shingles"),
        *[F.array_compact(_windows(_shingles(text), b)).alias(f"band{b}") for b in range(BANDS)]).collect()]
    for one in known:
        own = set(one["shingles"])
        one["need"] = math.ceil(CONTAINED * len(own))
        if not own:
            raise ValueError(f"a notice of {one['license']} has fewer than three words")
        others = [set(o["shingles"]) for o in known if o["license"] != one["license"]]
        one["telling"] = sorted(set().union(*(own - o for o in others if len(own & o) >= CONTAINED * len(own))))
    return known


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """(doc_id, license) of every known license whose notice stands in the document's whole text.

    Repeated rows give repeated results; null and empty texts carry none. Notices need
    at least three words.
    """
    known = _known(docs, notices)
    bands = [f"band{b}" for b in range(BANDS)]

    def among(items: Column, kind: str) -> Column:
        """Those of the items that any notice has."""
        wanted = sorted({k for one in known for k in one[kind]})
        return F.array_intersect(items, F.from_json(F.lit(json.dumps(wanted)), "array<long>"))

    hashed = docs.select("doc_id", _shingles(F.col("text")).alias("all"))
    found = hashed.select("doc_id", "all", among(F.col("all"), "shingles").alias("shingles"), *[
        among(_windows(F.col("all"), b), band).alias(band) for b, band in enumerate(bands)])
    # where the notices' shingles stand, in order; most texts have none
    places = F.filter(F.transform("all", lambda h, i: F.when(F.array_contains("shingles", h), F.struct(
        i.alias("at"), h.alias("hash")))), lambda p: p.isNotNull())
    found = found.withColumn("places", F.when(F.size("shingles") > 0, places)).drop("all")
    fields = ", ".join(f"{k} array<long>" for k in ("shingles", *bands, "telling"))
    table = F.from_json(F.lit(json.dumps(known)), f"array<struct<license string, unless string, need int, {fields}>>")

    def together(one: Column) -> Column:
        """Whether enough of the notice's shingles stand within a stretch of text not much longer than itself."""
        own = F.transform(F.filter("places", lambda p: F.array_contains(one["shingles"], p["hash"])), lambda p: p["at"])
        return bind(own, lambda at: F.exists(
            F.zip_with(at, F.slice(at, one["need"], F.size(at)), lambda a, b: b - a),
            lambda length: F.coalesce(length < STRETCH * F.size(one["shingles"]), F.lit(False))))

    def carried(one: Column) -> Column:
        near = F.size(one["shingles"]) < 3
        for band in bands:
            near = near | F.arrays_overlap(F.col(band), one[band])
        return (near & (F.size(F.array_intersect("shingles", one["shingles"])) >= CONTAINED * F.size(one["shingles"]))
                & (F.size(F.array_except(one["telling"], F.col("shingles"))) == 0) & together(one))

    def licenses(notices: Column) -> Column:
        return F.array_distinct(F.transform(notices, lambda one: one["license"]))

    counted = F.when(F.size("shingles") > 0, F.filter(table, carried))
    names = bind(counted, lambda n: licenses(F.filter(n, lambda one: one["unless"].isNull() | ~F.array_contains(
        licenses(n), one["unless"]))))
    # an outer explode, as Spark would compute the whole array a second time to filter before a plain one
    return found.select("doc_id", F.explode_outer(names).alias("license")).where("license is not null")
