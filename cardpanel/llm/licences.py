"""Licence notices in texts, by their likeness to known notices.

Each line and each paragraph of a text is reduced to its lower-case words. It is a
notice if the Dice coefficient of its word pairs with those of a template reaches
LEAST_LIKENESS. So is a stretch of words inside a longer line that starts with one of
the template's first pairs and ends where the template would.

A text can lack only so many pairs of a template that it is like. One of the first
pairs, one more than that, must occur in it; texts without any have no notice and are
not looked at further.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LIKENESS = 0.8

#: Usual wordings of notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("MIT", "Licensed under the MIT License."),
    # Both BSD licences begin with this sentence; the clause on names is in the longer one only.
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
]
NOTICES += [
    (name, f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
           f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
           "any later version.")
    for name, thing, kind, version in [
        ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
        ("LGPL-3.0", "library", "Lesser ", "3"), ("AGPL-3.0", "program", "Affero ", "3")]]
NOTICES += [
    (f"CC-{kind}-{version}", text)
    for kind, title in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
    for version, area in [("4.0", "International"), ("3.0", "Unported")]
    for text in [f"Licensed under CC {kind} {version}.",
                 f"This work is licensed under a Creative Commons {title} {version} {area} License."]]


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _first_pairs(pairs: list[str], shrink: float) -> list[str]:
    """The first pairs of a template, in order, of which a text like it has one at least."""
    distinct = list(dict.fromkeys(pairs))
    return distinct[:len(distinct) - math.ceil(len(distinct) * shrink) + 1]


def _version(words: list[str]) -> list[list[str]]:
    """For each number of a template but a final zero, the word pairs that state it."""
    usual = ("version", "v", "license", "licence")
    return [[f"{a} {b}"] if a.isdigit() else [f"{x} {b}" for x in dict.fromkeys((a, *usual))]
            for a, b in zip(words, words[1:]) if b.isdigit() and b != "0"]


def _any_of(pairs: set[str]) -> str:
    """A pattern for any of these pairs, sorted by first letter and word so that most words fail at once."""
    tree: dict[str, dict[str, list[str]]] = {}
    for a, b in sorted(p.split(" ") for p in pairs):
        tree.setdefault(a[0], {}).setdefault(a[1:], []).append(b)
    return "|".join(f"{c}(?:{'|'.join(f'{a} (?:{chr(124).join(b)})' for a, b in rest.items())})" for c, rest in tree.items())


def find_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 least: float = LEAST_LIKENESS) -> DataFrame:
    """doc_id and notices, an array of (licence, likeness, text), per row of `documents`.

    Of a line, paragraph or stretch's templates the likest counts, of equal ones the
    first by name. A licence whose version the notice does not state is named without one,
    like `GPL`. Where one notice contains another, the likelier stays, of equal ones
    the longer. `text` is its words in lower case. Null and empty texts have no notices.
    """
    shrink = least / (2 - least)
    templates, versions = [], {}
    for name, text in notices:
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        templates.append((name, sorted(set(pairs)), _first_pairs(pairs, shrink), len(words)))
        versions[name, len(words)] = _version(words)
    low = min(math.ceil(len(p) * shrink) for _, p, _, _ in templates)
    high = max(math.floor(len(p) / shrink) for _, p, _, _ in templates)
    strings = lambda values: F.array(*map(F.lit, values))
    known = strings(sorted({p for _, pairs, _, _ in templates for p in pairs}))

    # Each place where a template may start, with as many words as the longest one has.
    longest = max(n for _, _, _, n in templates)
    starting = _any_of({p for _, _, first, _ in templates for p in first})
    flat = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    starts = F.regexp_extract_all(flat, F.lit(f" (?=((?:{starting})(?= )(?: [^ ]++){{0,{longest - 2}}}))"), F.lit(1))

    clean = F.when(F.size("starts") > 0, F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ")).otherwise("")
    paragraphs = F.filter(F.split("clean", r"\n *\n"), lambda p: F.contains(p, F.lit("\n")))
    n_words = lambda u: F.length(u) - F.length(F.replace(u, F.lit(" "))) + 1
    # Repeated pairs count once, so a long unit may still have few; it is bounded by its own pairs below.
    units = F.filter(F.transform(F.concat(F.split("clean", "\n"), paragraphs), lambda u: F.trim(F.regexp_replace(u, r"[ \n]+", " "))),
                     lambda u: n_words(u) > low)
    paired = F.transform("units", lambda u: F.struct(u.alias("text"), _pairs(F.split(u, " ")).alias("pairs")))
    near = F.filter("paired", lambda u: F.size(u["pairs"]).between(low, high) & (F.size(F.array_intersect(u["pairs"], known)) >= low))

    def likeness(found: Column, pairs: list[str]) -> Column:
        return 2 * F.size(F.array_intersect(found, strings(pairs))) / (F.size(found) + len(pairs))

    def likest(options: list[Column]) -> Column:
        return F.array_min(F.array_compact(F.array(*options)))

    def option(dice: Column, name: str, n: int, text: Column, stated: Column) -> Column:
        same_version = reduce(and_, [F.arrays_overlap(stated, strings(pairs)) for pairs in versions[name, n]], F.lit(True))
        named = F.when(same_version, F.lit(name)).otherwise(F.lit(re.sub(r"-\d.*", "", name)))
        return F.struct((-dice).alias("order"), named.alias("licence"), text.alias("text"))

    def likest_of_unit(unit: Column) -> Column:
        return likest([F.when(F.size(unit["pairs"]).between(math.ceil(len(pairs) * shrink), math.floor(len(pairs) / shrink)),
                              option(likeness(unit["pairs"], pairs), name, n, unit["text"], unit["pairs"])) for name, pairs, _, n in templates])

    def likest_of_start(start: Column) -> Column:
        options = []
        for name, pairs, first, n in templates:
            place = F.array_position(strings(first), F.substring_index(start, " ", 2)).cast("int")
            text, beyond = (F.call_function("substring_index", start, F.lit(" "), F.lit(n + 1 + more) - place) for more in (0, 3))
            options.append(F.when(place > 0, option(likeness(_pairs(F.split(text, " ")), pairs), name, n, text, _pairs(F.split(beyond, " ")))))
        return likest(options)

    def is_best(notice: Column) -> Column:
        rank = lambda n: F.struct(n["likeness"], F.length(n["text"]))
        return ~F.exists("found", lambda other: (rank(other) > rank(notice)) & (
            F.contains(notice["text"], other["text"]) | F.contains(other["text"], notice["text"])))

    likely = lambda found: F.filter(found, lambda n: -n["order"] >= least)
    named = lambda n: F.struct(n["licence"].alias("licence"), (-n["order"]).alias("likeness"), n["text"].alias("text"))
    return (documents.select("doc_id", "text", F.coalesce(starts, F.array().cast("array<string>")).alias("starts"))
            .select("doc_id", "starts", clean.alias("clean")).select("doc_id", "starts", units.alias("units"))
            .select("doc_id", "starts", paired.alias("paired")).select("doc_id", "starts", near.alias("near"))
            .select("doc_id", F.concat(likely(F.transform("near", likest_of_unit)),
                                       likely(F.transform(F.array_distinct("starts"), likest_of_start))).alias("found"))
            .select("doc_id", F.array_distinct(F.transform("found", named)).alias("found"))
            .select("doc_id", F.filter("found", is_best).alias("notices")))
