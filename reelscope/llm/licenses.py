"""Licence statements in texts, found with built-in SQL functions.

Around every word like "license", as many words as a template has are
compared with it by the Dice coefficient over word pairs.  So a statement is
found wherever it stands, in a line of other text or wrapped over several.  A
template can only reach the wanted likeness if its number of pairs lies within
bounds that follow from the other's, which leaves few to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import column, unused_name

#: Identifier and wording of common licence statements.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
)
#: Separates words.  Dots within version numbers do, too, in templates and texts alike.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
#: Each template has one of these words.  Where one stands in a text, a statement may stand around it.
ANCHORS = ("license", "licensed", "licence", "licenced", "cc0", "permission", "redistribution")


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, lower-cased and without punctuation, with one spelling of licence."""
    plain = F.regexp_replace(F.lower(text), "licence", "license")
    return F.filter(F.split(plain, BETWEEN_WORDS), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """The distinct neighbouring pairs of some words."""
    return F.array_distinct(F.array_compact(F.zip_with(
        words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))))


def anchor_places(words: Column) -> Column:
    """Where anchor words stand, from 0."""
    return F.array_compact(F.transform(words, lambda w, at: F.when(w.isin(*ANCHORS), at)))


def template_table(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> list[tuple[str, str, int, int, list[str]]]:
    """Templates with their first anchor word and its place, their length in words, and their word pairs.

    They are worked out by the same expressions as those of the texts.
    """
    rows = spark.createDataFrame(list(templates), "license string, wording string").select("license", words_of(F.col("wording")).alias("words"))
    found = rows.select("license", "words", anchor_places(F.col("words"))[0].alias("at"), word_pairs(F.col("words")).alias("pairs")).collect()
    if missing := [r["license"] for r in found if r["at"] is None]:
        raise ValueError(f"templates without any of the words {', '.join(ANCHORS)}: {missing}")
    return [(r["license"], r["words"][r["at"]], r["at"], len(r["words"]), r["pairs"]) for r in found]


def find_licenses(spark: SparkSession, docs: DataFrame, text: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES,
                  min_likeness: float = 0.8) -> DataFrame:
    """``docs`` with ``licenses``: ``license``, ``likeness`` and ``statement`` of each licence statement.

    A statement belongs to the template it is most like, of equals to the
    longest, then to the identifier that comes last; of two statements that
    overlap, the better one by this order stays.  ``statement`` has its words
    without punctuation.  Null, empty and one-word texts have an empty array.
    A column named ``licenses`` is replaced.
    """
    known = F.array(*(F.struct(
        F.lit(name).alias("license"), F.lit(anchor).alias("anchor"), F.lit(at).alias("at"), F.lit(size).alias("size"),
        F.array(*map(F.lit, pairs)).alias("pairs")) for name, anchor, at, size, pairs in template_table(spark, templates)))
    # With a and b pairs, the coefficient is at most 2 min(a, b) / (a + b).
    least = min_likeness / (2 - min_likeness)

    def likeness(own: Column, template: Column) -> Column:
        few, many = F.least(F.size(own), F.size(template["pairs"])), F.greatest(F.size(own), F.size(template["pairs"]))
        return F.when(few >= least * many, 2 * F.size(F.array_intersect(own, template["pairs"])) / (few + many))

    def judged(words: Column, place: Column) -> Column:
        """The template that the words around an anchor are most like, with its likeness and place."""
        def compared(template: Column) -> Column:
            first = F.greatest(place - template["at"], F.lit(0))
            around = F.slice(words, first + 1, template["size"] + F.least(place - template["at"], F.lit(0)))
            return F.struct(_bound(word_pairs(around), lambda own: likeness(own, template)).alias("likeness"),
                            template["size"].alias("size"), template["license"].alias("license"), first.alias("first"))

        fitting = F.filter(known, lambda t: t["anchor"] == F.get(words, place))
        return F.array_max(F.filter(F.transform(fitting, compared), lambda f: f["likeness"] >= min_likeness))

    def separate(found: Column) -> Column:
        """Without those that overlap a better neighbour."""
        def beaten(own: Column, other: Column) -> Column:
            meet = (own["first"] < other["first"] + other["size"]) & (other["first"] < own["first"] + own["size"])
            return F.coalesce(meet & (own < other), F.lit(False))

        return F.filter(found, lambda own, at: ~beaten(own, F.get(found, at - 1)) & ~beaten(own, F.get(found, at + 1)))

    def statements(words: Column) -> Column:
        found = F.array_compact(F.transform(anchor_places(words), lambda place: judged(words, place)))
        return F.transform(_bound(F.array_distinct(found), separate), lambda f: F.struct(
            f["license"].alias("license"), f["likeness"].alias("likeness"),
            F.array_join(F.slice(words, f["first"] + 1, f["size"]), " ").alias("statement")))

    kept, held = [c for c in docs.columns if c.lower() != "licenses"], unused_name(docs, "licenses_found")
    found = _bound(words_of(F.coalesce(column(text), F.lit(""))), statements)
    return docs.select(*map(column, kept), found.alias(held)).select(*map(column, kept), column(held).alias("licenses"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of every document: how many, the licences, and the best likeness."""
    found = find_licenses(spark, spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", F.size("licenses").cast("long").alias("n_statements"),
        F.array_join(F.array_sort(F.array_distinct(F.col("licenses.license"))), ",").alias("licenses"),
        F.array_max("licenses.likeness").alias("likeness"))
