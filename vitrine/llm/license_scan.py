"""License scans: which licenses a document states.

Short notices and license paragraphs serve as templates. Documents and templates
are cut into overlapping windows, and each window gets a few MinHash values. Equal
values retrieve templates; exact shingle containment verifies them.

A window has to fit the template. Notices of a few words are looked up by
windows of one shingle, so a document that holds a notice always meets it. Longer
templates use windows of ``WIDTH`` shingles, which step by ``WIDTH`` in documents
and by one in templates. An unchanged copy, or one with its first or last word
changed, thus shares a whole window with its template and is always found. Copies
with more changes may share only parts of windows. If three of five shingles agree,
``HASHES`` values miss with a chance below half a percent.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.frames import small_frame
from vitrine.llm.scratch import Scratch, join_few
from vitrine.llm.text_columns import ascii_lower, shingles_of

PERCENT = 80
WIDTH = 4
HASHES = 6
#: Templates from this many shingles up hold a whole document window wherever it starts, even without their first
#: or last shingle.
LONG = 2 * WIDTH

#: Notices and opening paragraphs as their licenses ask authors to quote them: (license, text).
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD", "Licensed under the BSD License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]


def with_runs(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``runs``, the five-word shingles of ``text`` in order; punctuation is no part of words."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return rows.select(*keep, words.alias("words")).select(*keep, shingles_of(F.col("words")).alias("runs"))


def window_values(runs: Column, step: int) -> Column:
    """The MinHash values of each window of ``WIDTH`` runs.

    ``x ^ salt`` orders the hashes anew for each salt; the value is the hash that comes first. The salts
    differ in their top bits, which decide the order.
    """
    salts = [(k * 2 + 1 << 63) // HASHES - (1 << 63) for k in range(HASHES)]
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(runs), F.lit(1)), F.lit(step)), lambda i: i <= F.size(runs))

    def values(start: Column) -> Column:
        window = F.slice(runs, start, WIDTH)
        return F.array(*[F.array_min(F.transform(window, lambda x, s=salt: x.bitwiseXOR(F.lit(s)))) for salt in salts])

    return F.flatten(F.transform(starts, values))


def find_licenses(docs: DataFrame, templates: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, license, containment`` for each license found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``templates`` has ``license`` and ``text``; other columns are
    ignored. A license is found when the document holds ``percent`` percent or more of the five-word
    shingles of one of its templates; ``containment`` is the highest such share. Templates under five
    words match only texts of exactly these words. Null and empty texts state nothing. Repeated rows
    count once.
    """
    scratch = Scratch(docs.sparkSession, "license-scan")
    wanted = with_runs(templates, "license", "text").select(
        F.xxhash64("license", "text").alias("template"), "license", "runs")
    wanted = scratch.save("templates", wanted.dropDuplicates(["template"])).where(F.size("runs") > 0)
    long = F.size("runs") >= LONG
    keys = wanted.select("template", F.explode(F.when(long, window_values(F.col("runs"), 1)).otherwise(
        F.col("runs"))).alias("value"))
    keys = scratch.save("keys", keys.groupBy("value").agg(F.collect_set("template").alias("templates")))
    runs = with_runs(docs, "doc_id")
    # explode() would add a filter on the array's size, which Spark computes a second time.
    values = runs.select("doc_id", F.explode_outer(F.array_distinct(F.concat("runs", window_values(F.col("runs"), WIDTH)))).alias("value"))
    found = join_few(values, keys, "value").select("doc_id", F.explode("templates").alias("template"))
    found = scratch.save("found", found.groupBy("doc_id").agg(F.collect_set("template").alias("templates")))
    texts = with_runs(join_few(docs.select("doc_id", "text"), found, "doc_id"), "doc_id", "templates")
    pairs = join_few(texts.select("doc_id", F.col("runs").alias("held"), F.explode("templates").alias("template")),
                     wanted, "template")
    runs = F.array_distinct("runs")
    share = F.size(F.array_intersect(runs, "held")) / F.size(runs)
    return pairs.select("doc_id", "license", share.alias("containment")).where(
        F.col("containment") * 100 >= percent).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses stated in the whole ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         small_frame(spark, TEMPLATES, "license string, text string"))
