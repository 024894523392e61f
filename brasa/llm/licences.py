"""Finding licence notices by their likeness to known wordings.

Passages and templates are compared by the Dice coefficient over their sets of word pairs.  Two sets can only be
alike enough if their sizes are close, so each template is joined by the sizes it can match.

Passages are lines, paragraphs of several lines and, for notices among other words such as comment blocks, windows of
each template's length around one of its telling pairs.  What is alike enough shares so many pairs with its template
that it has one of these, so texts without any are left out before their words are compared.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch, documents
from brasa.llm.graph import sendable

LEAST_DICE = 0.8

#: Licence and wording of its usual notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # Both BSD licences begin with the same sentence; what follows their second condition tells them apart.
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                                     "permitted provided that the following conditions are met:"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                     "the following disclaimer in the documentation and/or other materials provided with the distribution. "
                     'This software is provided by the copyright holders and contributors "as is"'),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]


def plain(text: str | Column) -> Column:
    """The words in lower case, one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def words_of(text: str | Column) -> Column:
    """The words in lower case, without punctuation."""
    return F.split(plain(text), " ")


def word_pairs(text: str | Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation; a single word is its own pair."""
    words = words_of(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    # The last word has no neighbour, so its pair is the word alone; it counts only if there is no other.
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.lit(1), F.size(words) - 1)))


def telling_pairs(known: list[str], least: float = LEAST_DICE) -> list[str]:
    """So many of a template's pairs, the longest, that any passage alike enough has one of them."""
    shared = ceil(len(known) * least / (2 - least) - 1e-9)  # when the passage has no other pairs
    return sorted(known, key=lambda p: (-len(p), p))[:len(known) - shared + 1]


def _templates(notices: DataFrame) -> list:
    return notices.select("licence", words_of("wording").alias("words"), word_pairs("wording").alias("known")).collect()


def _tells(notices: DataFrame, least: float) -> list[str]:
    return sorted({p for r in _templates(notices) for p in telling_pairs(r.known, least)})


def _has_one(text: str, pairs: list[str]) -> Column:
    """Whether ``text`` has one of the pairs.  Few texts have even one of their longer words, which is cheaper to see."""
    words = {max(p.split(" "), key=len) for p in pairs}
    words = sorted(w for w in words if not any(o != w and o in w for o in words))
    some = lambda parts: lambda t: reduce(or_, (F.contains(t, F.lit(p)) for p in parts), F.lit(False))
    return (F.exists(F.array(F.lower(text)), some(words))
            & F.exists(F.array(F.concat(F.lit(" "), plain(text), F.lit(" "))), some([f" {p} " for p in pairs])))


def likely_texts(docs: DataFrame, notices: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """``doc_id`` and ``text`` of all rows that can hold a notice; rows equal in both come once."""
    return docs.select("doc_id", "text").where(_has_one("text", _tells(notices, least))).distinct()


def passages(docs: DataFrame) -> DataFrame:
    """Each line and each paragraph of several lines, for texts that differ in ``doc_id`` or ``text``.

    Returns ``doc_id``, ``content`` (a hash of the text), ``passage``, its number ``at``, and ``begin`` and ``end``, its
    place among the text's words.
    """
    lines, blocks = F.split("text", "\n"), F.split("text", r"\n\s*\n")
    parts = docs.select("doc_id", F.xxhash64("text").alias("content"), F.size(lines).alias("n_lines"),
                        F.posexplode(F.concat(lines, blocks)).alias("part", "passage"))
    is_line = F.col("part") < F.col("n_lines")
    counts = is_line | F.contains(F.trim("passage", F.lit("\n")), F.lit("\n"))
    in_text = Window.partitionBy("doc_id", "content").orderBy("part")
    n_words = F.regexp_count("passage", F.lit(r"[\p{L}\p{N}]+"))
    return (parts.withColumns({"counts": counts, "is_line": is_line, "n_words": n_words})
            .withColumn("at", (F.sum(F.col("counts").cast("int")).over(in_text) - 1).cast("int"))
            .withColumn("so_far", F.sum("n_words").over(in_text))
            # Paragraphs come after all lines, whose words are those of the whole text.
            .withColumn("end", F.when(F.col("is_line"), F.col("so_far")).otherwise(
                F.col("so_far") - F.max(F.when(F.col("is_line"), F.col("so_far"))).over(in_text)))
            .where(F.col("counts") & (F.col("n_words") > 0))
            .select("doc_id", "content", "at", "passage", (F.col("end") - F.col("n_words")).alias("begin"), "end"))


def _dice() -> tuple[Column, Column]:
    shared = F.size(F.array_intersect("pairs", "known"))
    return shared.alias("shared"), (2 * shared / (F.size("pairs") + F.size("known"))).alias("dice")


def find_notices(docs: DataFrame, notices: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """Lines and paragraphs of ``docs`` that are like a notice (``licence``, ``wording``).

    Returns the columns of ``passages`` with ``licence``, ``dice`` and ``shared``, the number of shared pairs, of the best
    template for each passage, the first by name on a tie.  A null or empty text has no passages; equal
    rows are searched once, and a null doc_id is kept.  Other columns are ignored.
    """
    close = (2 - least) / least  # sizes further apart than this can't reach the coefficient
    known = (notices.select("licence", word_pairs("wording").alias("known")).withColumn("n_known", F.size("known"))
             .withColumn("n", F.explode(F.sequence(F.ceil(F.col("n_known") / close).cast("int"),
                                                   F.floor(F.col("n_known") * close).cast("int")))))
    # A line of fewer words than any template allows, or of many more distinct pairs, finds no row to join.
    found = (passages(likely_texts(docs, notices, least)).where(_has_one("passage", _tells(notices, least)))
             .withColumn("pairs", word_pairs("passage")).withColumn("n", F.size("pairs")).join(sendable(known), "n"))
    place = ["doc_id", "content", "at", "passage", "begin", "end"]
    best = F.min(F.struct((-F.col("dice")).alias("less"), "licence", "shared")).alias("best")
    return (found.select(*place, "licence", *_dice()).where(F.col("dice") >= least).groupBy(*place).agg(best)
            .select(*place, "best.licence", (-F.col("best.less")).alias("dice"), "best.shared"))


def find_embedded(docs: DataFrame, notices: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """Windows of any text that are like a notice of two words or more, whatever stands around them.

    Returns the columns of ``find_notices``, with the window's words as ``passage`` and null as ``at``.  Windows may
    overlap.  Null, empty and repeated texts are treated as there.
    """
    marks = [(" ".join(p), at, len(r.words), r.licence, r.known) for r in _templates(notices)
             for tells in [set(telling_pairs(r.known, least))]
             for at, p in enumerate(zip(r.words, r.words[1:])) if " ".join(p) in tells]
    pairs = sorted({m[0] for m in marks})
    before, after = max((m[1] for m in marks), default=0), max((m[2] - m[1] for m in marks), default=0)
    rows = likely_texts(docs, notices, least).select("doc_id", F.xxhash64("text").alias("content"), words_of("text").alias("words"))

    pair = lambda i: F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))
    around = lambda i: F.transform(F.sequence(i - before, i + after), lambda k: F.get("words", k))
    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: pair(i).isin(pairs))
    cut = rows.select("doc_id", "content", F.explode(F.transform(
        places, lambda i: F.struct(i.alias("place"), pair(i).alias("pair"), around(i).alias("around")))).alias("cut"))
    known = docs.sparkSession.createDataFrame(marks, "pair string, mark int, n int, licence string, known array<string>")
    begin = F.greatest(F.lit(0), F.col("place") - F.col("mark")).cast("long")
    return (cut.select("doc_id", "content", "cut.*").join(F.broadcast(known), "pair")
            .withColumn("passage", F.array_join(F.slice("around", before + 1 - F.col("mark"), F.col("n")), " "))
            .withColumn("pairs", word_pairs("passage"))
            .select("doc_id", "content", F.lit(None).cast("int").alias("at"), "passage", begin.alias("begin"),
                    (F.col("place") - F.col("mark") + F.col("n")).cast("long").alias("end"), "licence", *_dice())
            .where(F.col("dice") >= least).distinct()
            .select("doc_id", "content", "at", "passage", "begin", "end", "licence", "dice", "shared"))


def each_once(found: DataFrame) -> DataFrame:
    """Of passages that overlap, keep the one that shares the most with its template, then the most alike one.

    So the words in which close wordings differ decide between them, and a whole notice goes before a part of it.
    """
    by_place = Window.partitionBy("doc_id", "content").orderBy("begin", "end")
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("fresh", F.coalesce(F.col("begin") >= reach, F.lit(True)).cast("int"))
    ranked = F.array_sort(F.collect_list(F.struct(
        (-F.col("shared")).alias("less"), (-F.col("dice")).alias("unlike"), F.col("at").isNull().alias("is_window"), "licence",
        "begin", "end", "at", "passage", "dice"))).alias("all")
    overlap = lambda a, b: (a["begin"] < b["end"]) & (b["begin"] < a["end"])
    best = F.aggregate("all", F.slice("all", 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: overlap(k, x)), kept).otherwise(F.concat(kept, F.array(x))))
    return (apart.withColumn("cluster", F.sum("fresh").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "content", "cluster").agg(ranked).select("doc_id", F.explode(best).alias("best"))
            .select("doc_id", "best.begin", "best.end", "best.passage", "best.licence", "best.dice"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents, each once: its place among the text's words, its licence and likeness."""
    notices = spark.createDataFrame(NOTICES, "licence string, wording string")
    texts = Scratch(spark, "licences").store(likely_texts(documents(spark, data_dir), notices), "texts")
    return each_once(find_notices(texts, notices).unionByName(find_embedded(texts, notices)))
