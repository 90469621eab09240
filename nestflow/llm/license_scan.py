"""Licence scan: notices matched to templates by TF-IDF cosine, and inherited along directories.

Every line of every file is a vector of its words weighted by their rarity among all lines.  A line is a
licence notice when its cosine to a template is MIN_COSINE or more.  A licence file is also compared as a
whole, its words weighted by how often it has them, with the full texts in ``license_texts``; where one
is as close, it counts before any notice within the file.  The comment that a source file starts with is
also read by paragraphs, since its notices are wrapped over several lines, and compared with HEADERS.  An
SPDX line names the licence itself and counts before any notice.  A file with a notice or such a text has that
licence.  One without takes the licence of the nearest directory above it (or its own) that holds a
licence file, found by joining the directories of each path.

Only DataFrame functions are used.  The words that a line shares with a template bound their cosine,
whatever else the line holds, so ordinary text drops out in the scan and only the few lines left are
joined with the counts of their other words.

Defined cases: a file without text has no notice; one without a path inherits nothing; of several
notices in a file the closest counts, of equal ones the first name; rows that share an id and path are
scanned as one file; of several licence files in a directory the closest match counts.  The two BSD licences
begin alike, so a header with no more than that beginning is taken for BSD-3-Clause.
"""

from __future__ import annotations

from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.session import ensure_checkpoint_dir

MIN_COSINE = 0.7
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"

#: Common notices and the short names of their licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work, CC0 1.0"),
]

#: The notices that licences ask for at the start of each source file, a paragraph each.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]

_COMMENT_MARK = r"(?://+|/?\*+/?|#+|--+|;+|%+|<!--)"
_SPDX = "SPDX-License-Identifier:"


def license_texts() -> list[tuple[str, str]]:
    """Short names and full texts of common licences."""
    return [(path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]


def _words(text: Column) -> Column:
    """Words in lower case; a version number is one word."""
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])"), lambda w: w != "")


def _terms(line: Column) -> Column:
    return F.array_distinct(_words(line))


def _lines(files: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return files.select(F.col(id_col).alias("id"), F.explode(F.split(text_col, "\n")).alias("text")).select("id", _terms(F.col("text")).alias("terms"))


def count_lines(files: DataFrame, text_col: str = "text") -> DataFrame:
    """(term, n): in how many lines each word occurs; the empty word, which no line has, counts all lines."""
    lines = _lines(files, text_col, text_col)
    return lines.select(F.explode(F.array_append("terms", "")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def _rarity(n_lines: int, n: Column) -> Column:
    return F.log((1 + F.lit(n_lines)) / (1 + n)) + 0.01


def _weights(words: DataFrame, counts: DataFrame) -> tuple[int, dict[str, float]]:
    """The number of lines and the rarity of each of the given words (term), which fit one machine."""
    n_lines = sum(row["n"] for row in counts.filter("term = ''").collect())
    met = F.broadcast(words.select("term").distinct()).join(counts, "term").collect()
    rarity = lambda n: log((1 + n_lines) / (1 + n)) + 0.01
    return n_lines, {row["term"]: rarity(0) for row in words.collect()} | {row["term"]: rarity(row["n"]) for row in met}


def notices(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "doc_id", text_col: str = "text", counts: DataFrame | None = None) -> DataFrame:
    """(id, license, cosine) of the closest notice in each file that has one; templates have license and notice."""
    counts = counts if counts is not None else count_lines(files, text_col).checkpoint()
    wanted = [row for row in templates.select("license", _terms(F.col("notice")).alias("terms")).collect() if row["terms"]]
    n_lines, weight = _weights(templates.select(F.explode(_terms(F.col("notice"))).alias("term")), counts)
    if not wanted:
        return files.select(F.col(id_col).alias("id"), F.lit("").alias("license"), F.lit(0.0).alias("cosine")).limit(0)

    known = F.array(*[F.lit(w) for w in weight])
    weights = F.create_map(*[F.lit(x) for pair in weight.items() for x in pair])
    square = lambda terms: F.aggregate(terms, F.lit(0.0), lambda total, w: total + F.pow(weights[w], F.lit(2.0)))
    lengths = [sum(weight[w] ** 2 for w in row["terms"]) for row in wanted]
    vectors = F.array(*[
        F.struct(F.lit(row["license"]).alias("license"), F.lit(length).alias("length"), F.array(*[F.lit(w) for w in row["terms"]]).alias("terms"))
        for row, length in zip(wanted, lengths)
    ])
    shared = lambda t: F.struct(t["license"].alias("license"), t["length"].alias("length"), square(F.array_intersect("terms", t["terms"])).alias("dot"))

    # A line is at least as long as what it shares with a template, so its cosine is at most the root of dot / length.
    near = (
        _lines(files, id_col, text_col)
        .withColumn("inside", square(F.array_intersect("terms", known)))
        .filter(F.col("inside") >= min_cosine**2 * min(lengths) * (1 - 1e-9))
        .withColumn("near", F.filter(F.transform(vectors, shared), lambda t: t["dot"] >= min_cosine**2 * t["length"] * (1 - 1e-9)))
        .filter(F.size("near") > 0)
        .checkpoint()
    )
    different = near.dropDuplicates(["terms"]).select("terms", "inside", "near")
    others = (
        different.select("terms", F.explode(F.array_except("terms", known)).alias("term"))
        .join(counts, "term")
        .groupBy("terms")
        .agg(F.sum(F.pow(_rarity(n_lines, F.col("n")), F.lit(2.0))).alias("outside"))
    )
    total = F.col("inside") + F.coalesce("outside", F.lit(0.0))
    closest = F.array_min(F.transform("near", lambda t: F.struct((-F.round(t["dot"] / F.sqrt(t["length"] * total), 9)).alias("far"), t["license"].alias("license"))))
    matches = different.join(others, "terms", "left").select("terms", closest.alias("best")).filter(F.col("best.far") <= -min_cosine)
    best = near.select("id", "terms").join(matches, "terms").groupBy("id").agg(F.min("best").alias("best"))
    return best.select("id", "best.license", (-F.col("best.far")).alias("cosine"))


def whole_licenses(files: DataFrame, texts: DataFrame, counts: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, cosine) of the closest full text for each file that is one; texts have license and text.

    ``counts`` is the result of ``count_lines`` for a table that holds the files.
    """
    wanted = [(row["license"], Counter(row["words"])) for row in texts.select("license", _words(F.col("text")).alias("words")).collect() if row["words"]]
    n_lines, weight = _weights(texts.select(F.explode(_terms(F.col("text"))).alias("term")), counts)
    value = lambda times, rarity: (1 + log(times)) * rarity if times else 0.0
    lengths = [sqrt(sum(value(n, weight[w]) ** 2 for w, n in words.items())) for _, words in wanted]
    rows = [(w, [value(words[w], weight[w]) / length for (_, words), length in zip(wanted, lengths)]) for w in weight]
    vectors = files.sparkSession.createDataFrame(rows, "term string, shares array<double>")

    own = (1 + F.log(F.col("times"))) * _rarity(n_lines, F.col("n"))
    terms = files.select(F.col(id_col).alias("id"), F.explode(_words(F.col(text_col))).alias("term")).groupBy("id", "term").agg(F.count("*").alias("times"))
    weighted = terms.join(counts, "term").join(F.broadcast(vectors), "term", "left").select("id", own.alias("own"), "shares")
    dots = [F.coalesce(F.sum(F.col("own") * F.col("shares")[k]), F.lit(0.0)).alias(f"dot{k}") for k in range(len(wanted))]
    sums = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"), *dots)
    far = [F.struct((-F.round(F.col(f"dot{k}") / F.col("length"), 9)).alias("far"), F.lit(name).alias("license")) for k, (name, _) in enumerate(wanted)]
    best = sums.select("id", F.array_min(F.array(*far)).alias("best")).filter(F.col("best.far") <= -min_cosine)
    return best.select("id", "best.license", (-F.col("best.far")).alias("cosine"))


def header_paragraphs(text: Column) -> Column:
    """Paragraphs of the comment that a text starts with, without comment marks and copyright lines; none without a comment."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(rf"^\s*({_COMMENT_MARK}|$)")), True)
    comment = (
        F.when(text.rlike(r"^\s*/\*"), F.substring_index(text, "*/", 1))
        .when(text.rlike(r"^\s*<!--"), F.substring_index(text, "-->", 1))
        .when(code == 0, text)
        .otherwise(F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n"))
    )
    bare = F.regexp_replace(comment, rf"(?m)^[ \t]*{_COMMENT_MARK}?[ \t]*", "")
    notices_only = F.regexp_replace(bare, r"(?mi)^(copyright|\(c\)|©|spdx-|!).*$", "")
    return F.split(notices_only, r"\n\s*\n")


def header_notices(files: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What source files say of their licence: (id, license, cosine) by SPDX lines, and by the notices in their first comment."""
    text = F.col("text")
    marked = files.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(text.rlike(rf"^\s*{_COMMENT_MARK}") | text.contains(_SPDX)).checkpoint()
    name = r"[A-Za-z0-9.+-]+"
    named = F.regexp_extract("text", rf"{_SPDX}[ \t]*\(?({name}(?: (?:AND|OR|WITH) {name})*)", 1)
    short = F.regexp_replace(named, r"-only\b|-or-later\b|\+", "").alias("license")
    spdx = marked.select("id", short).filter("license != ''").groupBy("id").agg(F.min("license").alias("license")).withColumn("cosine", F.lit(1.0))
    paragraphs = marked.select("id", F.explode(header_paragraphs(text)).alias("text")).select("id", F.translate("text", "\n", " ").alias("text"))
    templates = files.sparkSession.createDataFrame(HEADERS, "license string, notice string")
    return spdx, notices(paragraphs, templates, id_col="id", counts=counts)


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(id, path, license, cosine, origin) for every file; origin is 'notice', 'directory' or null."""
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    templates = templates if templates is not None else spark.createDataFrame(TEMPLATES, "license string, notice string")
    place = F.col(path_col)
    counts = count_lines(files, text_col).checkpoint()
    named = files.filter(F.element_at(F.split(place, "/"), -1).rlike(LICENSE_FILE))
    texts = spark.createDataFrame(license_texts(), "license string, text string")
    whole = whole_licenses(named, texts, counts, id_col=id_col, text_col=text_col).checkpoint()
    spdx, headers = header_notices(files, counts, id_col, text_col)
    near = notices(files, templates, id_col=id_col, text_col=text_col, counts=counts).unionByName(headers)
    near = near.groupBy("id").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best")).select("id", "best.license", (-F.col("best.far")).alias("cosine"))
    named = spdx.unionByName(near.join(spdx, "id", "left_anti"))
    found = named.join(whole, "id", "left_anti").unionByName(whole).checkpoint()
    own = files.select(F.col(id_col).alias("id"), place.alias("path"), F.regexp_replace(place, "/?[^/]*$", "").alias("directory"), F.element_at(F.split(place, "/"), -1).alias("name"))

    license_files = own.filter(F.col("name").rlike(LICENSE_FILE)).join(found, "id")
    best = F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license")).alias("best")
    licensed = license_files.groupBy(F.col("directory").alias("above")).agg(best)

    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    directories = own.select("directory").filter("directory IS NOT NULL").distinct()
    inherited = (
        directories.select("directory", F.explode(above).alias("a"))
        .select("directory", "a.*")
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max_by("best", "depth").alias("best"))
    )
    rows = own.join(found, "id", "left").join(inherited, "directory", "left")
    return rows.select(
        F.col("id").alias(id_col), F.col("path").alias(path_col),
        F.coalesce("license", "best.license").alias("license"), F.coalesce("cosine", "best.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("best").isNotNull(), "directory").alias("origin"),
    )
