"""License notices in documents, retrieved by MinHash over text windows.

A notice may stand anywhere in a long text, so windows as long as each template
slide over it.  Windows and templates that share a MinHash value in any band
are candidates; exact shingle containment decides.  Notices of one family share
most of their wording, so of several that match the same place only the one with
the most shingles there counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.storage import bounded, materialized
from shopfloor.llm.texts import once

SHINGLE_WORDS = 5
#: Share of a template's shingles that must stand in the document.
CONTAINED = 0.8
#: MinHash functions, each a band of its own.
BANDS = 24
#: Windows start at every so manieth part of their length.
STEPS = 8

#: How short references start.
VERBS = ("Released", "Licensed", "Distributed")
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
_FREE_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Notices by which documents state their licence, in their usual wording.
NOTICES = {
    "mit-reference": "Released under the MIT License.",
    "apache-2.0-reference": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0-reference": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4.0-reference": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0-reference": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the '
    "License for the specific language governing permissions and limitations under the License.",
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "bsd-2-clause": _BSD_TERMS.format("1. ", "2. "),
    "bsd-3-clause": f"{_BSD_TERMS.format('1. ', '2. ')} 3. {_BSD_NAMES}",
    "isc": f"{_FREE_USE}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": f"{_FREE_USE}.",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
    "it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
    "commercial or non-commercial, and by any means.",
    "cc0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
    "this software to the public domain worldwide.",
    "cc0-1.0-reference": "Licensed under CC0 1.0.",
    "mpl-1.1": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
    "this file except in compliance with the License.",
    "cddl-1.0": "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
    '"License"). You may not use this file except in compliance with the License.',
    "epl-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "gpl-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License version 2 as published by the Free Software Foundation.",
    "artistic-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the Artistic License (2.0).",
    "bsl-1.0-reference": "Distributed under the Boost Software License, Version 1.0.",
    "eupl-1.2-reference": "Licensed under the EUPL, Version 1.2",
    "ofl-1.1-reference": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
}
#: Further wordings of the same notices, as (notice, text).
WORDINGS = [
    ("bsd-2-clause", _BSD_TERMS.format("", "")),
    ("bsd-3-clause", f"{_BSD_TERMS.format('', '')} {_BSD_NAMES}"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

#: The GNU licences by name: what they usually call the work, their kind and version.
GNU = {
    "gpl-1.0": ("program", "General", "1"),
    "gpl-2.0": ("program", "General", "2"),
    "gpl-3.0": ("program", "General", "3"),
    "lgpl-2.0": ("library", "Library General", "2"),
    "lgpl-2.1": ("library", "Lesser General", "2.1"),
    "lgpl-3.0": ("library", "Lesser General", "3"),
    "agpl-3.0": ("program", "Affero General", "3"),
}
for _name, (_work, _kind, _version) in GNU.items():
    NOTICES.setdefault(
        _name,
        f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License as "
        f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
    )
    NOTICES.setdefault(f"{_name}-reference", f"This work is licensed under the GNU {_kind} Public License, version {_version}.")
    _short = _version if "." in _version else f"{_version}.0"
    WORDINGS += [(f"{_name}-reference", f"{_verb} under the GNU {_kind} Public License v{_short}.") for _verb in VERBS]

#: The terms of Creative Commons licences, and what their versions are called.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _version, _scope in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}.items():
    for _terms, _title in CREATIVE_COMMONS.items():
        _name = f"cc-{_terms.lower()}-{_version}-reference"
        _texts = [
            f"Licensed under CC {_terms} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License.",
        ]
        NOTICES.setdefault(_name, _texts[0])
        WORDINGS += [(_name, _text) for _text in _texts if _text != NOTICES[_name]]

for _name, _title in {
    "mit": "MIT License",
    "isc": "ISC License",
    "bsd": "BSD License",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "apache-2.0": "Apache License 2.0",
    "mpl-2.0": "Mozilla Public License 2.0",
}.items():
    _texts = [f"{_verb} under the {_title}." for _verb in VERBS]
    NOTICES.setdefault(f"{_name}-reference", _texts[0])
    WORDINGS += [(f"{_name}-reference", _text) for _text in _texts if _text != NOTICES[f"{_name}-reference"]]


def collision_chance(similarity: float, bands: int = BANDS) -> float:
    """The chance that two sets of this Jaccard similarity share a MinHash value in any band."""
    return 1 - (1 - similarity) ** bands


def with_shingles(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with ``shingles`` in place of the text: hashes of its five-word shingles in order.

    Case and punctuation don't matter; fewer than five words give none.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    none = F.expr("cast(array() as array<long>)")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
        found = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
        return F.when(F.size(words) >= SHINGLE_WORDS, found).otherwise(none)

    return rows.withColumn("shingles", once(words, hashes)).drop(text)


def _least(hashes: Column, band: int) -> Column:
    """The least value of the band's hash function over ``hashes``, and the shingle that gives it."""
    values = F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("value"), h.alias("shingle")))
    return F.struct(F.lit(band).alias("band"), F.array_min(values).alias("least"))


def signature(hashes: Column) -> Column:
    """The MinHash values of ``hashes`` in all bands."""
    return F.array(*[_least(hashes, band) for band in range(BANDS)])


def _places(shingles: Column, distinct: Column, size: Column) -> Column:
    """Where a template stands: ``first`` and ``end`` of windows of its ``size``, and ``n``, how many of its shingles they hold.

    These are the windows that hold the ``CONTAINED`` share of it, or the fullest ones if words inserted into the notice leave none.
    """
    hits = F.filter(F.sequence(F.lit(0), F.size(shingles) - 1), lambda i: F.array_contains(distinct, F.get(shingles, i)))
    held = lambda i: F.size(F.array_intersect(distinct, F.slice(shingles, i + 1, size)))
    windows = F.transform(hits, lambda i: F.struct(held(i).alias("n"), i.alias("first"), (i + size).alias("end")))
    least = lambda found: F.least(CONTAINED * F.size(distinct), F.array_max(found)["n"])
    return once(windows, lambda found: once(least(found), lambda n: F.filter(found, lambda w: w["n"] >= n)))


def _beaten(place: Column, others: Column) -> Column:
    """Whether another licence has more shingles at the same place."""
    rank = lambda p: F.struct(p["n"].alias("n"), p["contained"].alias("contained"), p["license"].alias("license"))

    def by(other: Column) -> Column:
        shared = F.least(other["end"], place["end"]) - F.greatest(other["first"], place["first"])
        same = 2 * shared >= F.least(other["end"] - other["first"], place["end"] - place["first"])
        return same & (other["license"] != place["license"]) & (rank(other) > rank(place))

    return F.exists(others, by)


def license_matches(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``license`` and ``contained``, the share of its template found, for each document and matching licence.

    ``templates`` has the columns ``license`` and ``text``, with one row for each
    wording; all together, they must fit into memory.  Where templates of several
    licences match the same place, only the one with the most shingles there
    counts.  Templates and documents of under five words match nothing.  Null
    texts have no words.
    """
    wanted = with_shingles(templates.select("license", "text")).where(F.size("shingles") > 0)
    wanted = materialized(wanted.withColumn("template", F.monotonically_increasing_id()))
    wanted = wanted.withColumn("distinct", F.array_distinct("shingles")).withColumn("size", F.size("shingles"))
    bands = materialized(wanted.select("template", "size", F.explode(signature(F.col("shingles"))).alias("b")))
    bands = bands.select("template", "size", "b.band", "b.least.value", "b.least.shingle")
    # A window shares a band's value only if it holds the very shingle that gave the template that value.
    sizes = materialized(bands.select("shingle", "size").distinct())
    keys = [r[0] for r in sizes.select("shingle").distinct().collect()]
    if not keys:
        return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.lit("").alias("license"), F.lit(0.0).alias("contained")).limit(0)
    key_array = F.array(*map(F.lit, keys))

    rows = with_shingles(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").alias("text")))
    rows = materialized(rows.where(F.arrays_overlap("shingles", key_array)).withColumn("row", F.monotonically_increasing_id()))
    # Texts in blocks as long as the longest template, each with its neighbours, so that a
    # place carries what its windows need and not the whole text.
    length = wanted.agg(F.max("size")).first()[0]

    def block(b: Column) -> Column:
        start = F.greatest(F.lit(0), (b - 1) * length)
        return F.struct(start.alias("start"), (b * length - start).alias("own"), F.slice("shingles", start + 1, (b + 2) * length - start).alias("part"))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("shingles") - 1) / length).cast("int")), block)
    near = rows.select("row", F.explode(blocks).alias("b")).select("row", "b.*").withColumn("keys", F.array_intersect("part", key_array))
    places = F.sequence(F.col("own"), F.least(F.col("own") + length, F.size("part")) - 1)
    places = F.filter(places, lambda i: F.array_contains("keys", F.get(F.col("part"), i)))
    near = near.select("row", "part", "start", F.explode(places).alias("at"))
    near = near.select("row", "part", "start", (F.col("start") + F.col("at")).alias("place"), F.get("part", "at").alias("shingle"))
    near = near.join(F.broadcast(sizes), "shingle")
    # All windows of that length over the place, at every STEPS-th part of the length.
    step = F.greatest(F.lit(1), F.floor(F.col("size") / STEPS).cast("int"))
    low = F.greatest(F.lit(0), F.ceil((F.col("place") - F.col("size") + 1) / step).cast("int"))
    near = near.select("row", "part", "start", "size", F.explode(F.sequence(low, F.floor(F.col("place") / step).cast("int"))).alias("k"), step.alias("step"))
    windows = near.select("row", "size", F.slice("part", F.col("k") * F.col("step") - F.col("start") + 1, F.col("size")).alias("window"))
    windows = windows.distinct().select("row", "size", F.explode(signature(F.col("window"))).alias("b"))
    found = windows.select("row", "size", "b.band", "b.least.value").join(F.broadcast(bands), ["size", "band", "value"])
    found = bounded(materialized(found.select("row", "template").distinct()))

    pairs = rows.join(found, "row").join(F.broadcast(wanted.select("template", "license", "distinct", "size")), "template")
    contained = F.size(F.array_intersect("distinct", "shingles")) / F.size("distinct")
    pairs = pairs.withColumn("contained", contained).where(F.col("contained") >= CONTAINED)
    pairs = pairs.withColumn("places", _places(F.col("shingles"), F.col("distinct"), F.col("size")))
    # Places can meet only those that start in the same or a neighbouring block as long
    # as the longest template, so a text with many notices is compared block by block.
    places = pairs.select("row", "doc_id", "license", "contained", F.inline("places"))
    places = places.withColumn("home", F.floor(F.col("first") / length))
    places = places.withColumn("block", F.explode(F.array(*[F.col("home") + k for k in (-1, 0, 1)])))
    place = F.struct("n", "contained", "license", "first", "end", "home")
    blocks = places.groupBy("row", "doc_id", "block").agg(F.collect_list(place).alias("places"))
    best = F.filter("places", lambda p: (p["home"] == F.col("block")) & ~_beaten(p, F.col("places")))
    best = blocks.select("row", "doc_id", F.explode(best).alias("m")).groupBy("row", "doc_id", "m.license")
    return best.agg(F.max("m.contained").alias("contained")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document: one row for each document and notice."""
    templates = spark.createDataFrame([*NOTICES.items(), *WORDINGS], "license string, text string")
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"), templates)
