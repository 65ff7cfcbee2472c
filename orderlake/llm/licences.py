"""Licence statements in documents, by a trained paragraph classifier.

Paragraphs are the lines of a text, read in windows of ``WINDOW`` words that overlap by as many as
a statement has, so that it counts the same in a long paragraph as on a line of its own. A multinomial logistic
regression on hashed words and word pairs tells licence families and ``unknown`` apart in every window.
It's trained on licence names in the phrases that announce them, on sentences of licence texts, both
bare and inside ordinary text, and, as unknown, on ordinary text and on those phrases without a name.

A family counts only if its probability exceeds what unknown windows held out of training reach.
The wording then confirms it: the window must have the words of one of the family's names, or
most words of one of its sentences.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.storage import new_run_dir

# Names of each family, as licence notices, headings and file headers write them.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3", "AGPL-3.0"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD License"],
    "cc-by": ["CC BY 4.0", "CC-BY-3.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC-BY-NC-3.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "LGPL", "LGPLv3", "LGPL-2.1"],
    "mit": ["MIT License", "MIT Licence", "MIT"],
    "mpl-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0", "MPL-2.0"],
    "public-domain": ["CC0 1.0 Universal", "CC0-1.0", "Unlicense"],
}
# Sentences by which a licence text or notice is known without its name.
SENTENCES = {
    "apache-2.0": ["you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "proprietary": ["All rights reserved", "may not be reproduced without prior written permission"],
    "public-domain": ["dedicated to the public domain", "This is free and unencumbered software released into the public domain"],
}
# What stands around a name. A name of one word means nothing without one of these.
PHRASES = [
    "Released under the {}", "Licensed under the {}", "This work is licensed under the {}", "Available under {}",
    "distributed under the terms of the {}", "SPDX-License-Identifier: {}", "License: {}", "{} license", "subject to the {}",
]
ANNOUNCING = ["licence", "license", "licensed", "released", "available", "distributed", "terms", "spdx", "subject", "copyright"]
UNKNOWN = "unknown"
FAMILIES = [*sorted({*NAMES, *SENTENCES}), UNKNOWN]
MAX_ORDINARY = 4_000
WINDOW, OVERLAP = 64, 17
MIN_SHARE = 0.75
# The sample is small; every task sends the whole gradient in each step.
TRAINING_TASKS = 4


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def _windows(words: Column) -> Column:
    """Runs of ``WINDOW`` words, each with the last ``OVERLAP`` of the one before; one for a short text."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - OVERLAP), F.lit(WINDOW - OVERLAP))
    return F.transform(starts, lambda start: F.slice(words, start, WINDOW))


def terms(words: Column) -> Column:
    """The words and each two neighbours."""
    return F.concat(words, F.zip_with(words, F.slice(words, 2, WINDOW), lambda a, b: F.concat_ws(" ", a, b)))


def _table(docs: DataFrame, rows: list[tuple[str, str]]) -> DataFrame:
    return docs.sparkSession.createDataFrame(rows, "family string, text string")


def training_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(words, family, held_out): licence statements, bare and inside ordinary text, and unknown windows.

    Ordinary text is a paragraph each of at most ``MAX_ORDINARY`` documents, those with the lowest
    hash of their id; paragraphs with a word of ``ANNOUNCING``, or with ``reserved``, may state a
    licence and are passed over.
    """
    folder = new_run_dir(docs.sparkSession, "licences")
    # Only ids are ordered. There are at most MAX_ORDINARY of them, so they are broadcast.
    chosen = docs.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(MAX_ORDINARY)
    docs.select(id_column, text_column).join(F.broadcast(chosen), id_column, "left_semi").select(
        F.explode(F.split(text_column, "\n", -1)).alias("text")
    ).write.parquet(f"{folder}/chosen")
    signals = F.array(*map(F.lit, [*ANNOUNCING, "reserved", "permission", "permitted", "domain"]))
    ordinary = docs.sparkSession.read.parquet(f"{folder}/chosen").select(_words(F.col("text")).alias("words"))
    ordinary = ordinary.where((F.size("words") > 0) & ~F.arrays_overlap("words", signals)).select(F.explode(_windows(F.col("words"))).alias("words"))
    ordinary.withColumn("n", F.row_number().over(Window.orderBy(F.xxhash64("words"), "words"))).where(F.col("n") <= 2 * MAX_ORDINARY).write.parquet(f"{folder}/ordinary")
    ordinary = docs.sparkSession.read.parquet(f"{folder}/ordinary")

    named = [(f, p.format(n)) for f, names in NAMES.items() for n in names for p in PHRASES]
    named += [(f, n) for f, names in NAMES.items() for n in names if {" ", "-"} & {*n}]
    stated = named + [(f, s) for f, all_ in SENTENCES.items() for s in all_ for _ in PHRASES]
    empty = [(UNKNOWN, p.format(w)) for p in PHRASES for w in ("", "bridge", "new", "driving", "name of the", "government", "fishing", "first")]
    lone = [(UNKNOWN, w) for w in ("mit", "by", "by 4 0", "public", "general public", "rights", "all", "apache", "version 2 0", "license", "licence", "free of charge", "rights of way")]
    texts = _table(docs, stated + [(f, t) for f, t in empty + lone for _ in range(4)])
    # Each text comes bare, and with ordinary words before and after it.
    copies = texts.select("family", _words(F.col("text")).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("copy"))
    # Whatever their number, ordinary windows are dealt to all families alike.
    copies = copies.withColumn("n", F.pmod(F.xxhash64("family", "copy", "own"), F.lit(max(1, ordinary.count()))) + 1)
    around = ordinary.select("n", F.col("words").alias("around"))
    room = F.when(F.col("copy") < 2, 0).otherwise(F.greatest(F.lit(0), WINDOW - F.size("own")))
    before = F.pmod(F.xxhash64("n", "copy"), room + 1).cast("int")
    mixed = copies.join(around, "n", "left").withColumn("around", F.coalesce("around", F.array().cast("array<string>"))).select(
        "family", F.concat(F.slice("around", 1, before), "own", F.slice("around", before + 1, room - before)).alias("words")
    )
    rows = mixed.union(ordinary.select(F.lit(UNKNOWN), "words"))
    return rows.withColumn("held_out", F.pmod(F.xxhash64("words", "family"), F.lit(4)) == 0)


def fit_licences(examples: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability that a family must exceed."""
    number = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1
    rows = examples.withColumn("label", number)
    rows = rows.withColumn("terms", terms(F.col("words")))
    steps = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(regParam=1e-4, maxIter=60),
    ]
    model = Pipeline(stages=steps).fit(rows.where("not held_out").coalesce(TRAINING_TASKS))
    unknown = model.transform(rows.where(F.col("held_out") & (F.col("family") == UNKNOWN)))
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(FAMILIES) - 1))
    reached = unknown.agg(F.percentile_approx(known, 0.999)).first()[0] or 0.0
    return model, max(0.3, min(0.5, reached))


def _wording(words: Column, family: Column) -> Column:
    """The largest part of the words of one of the family's names or sentences that ``words`` has.

    A name must be there whole, and one of a single word needs an announcing word beside it.
    """
    rows = []
    for name in FAMILIES[:-1]:
        names = [F.struct(_words(F.lit(n)).alias("words"), F.lit(1.0).alias("needed")) for n in NAMES.get(name, ())]
        sentences = [F.struct(_words(F.lit(s)).alias("words"), F.lit(MIN_SHARE).alias("needed")) for s in SENTENCES.get(name, ())]
        rows.append(F.struct(F.lit(name).alias("family"), F.array(*names, *sentences).alias("forms")))
    forms = F.get(F.filter(F.array(*rows), lambda r: r["family"] == family), F.lit(0))["forms"]
    announced = F.arrays_overlap(words, F.array(*map(F.lit, ANNOUNCING)))

    def share(form: Column) -> Column:
        own = F.array_distinct(form["words"])
        # Versions differ, so numbers don't count.
        own = F.filter(own, lambda w: ~w.rlike(r"^\d+$"))
        part = F.size(F.array_intersect(own, words)) / F.size(own)
        return F.when((part >= form["needed"]) & ((F.size(own) > 1) | announced), part).otherwise(0.0)

    return F.array_max(F.transform(forms, share))


def licence_statements(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each paragraph that states a licence: ``doc_id``, ``paragraph``, ``family``, ``chance``, ``share``, ``text``.

    Paragraphs are numbered from 0; one that states several licences has a row for each family.
    ``chance`` is the classifier's highest probability and ``share`` the part of the words of a name
    or sentence of the family that the paragraph has. NULL and empty texts have no statements, and a
    repeated document counts once. Other columns aren't read. An empty table gives no rows.
    """
    model, limit = fit_licences(training_windows(docs, id_column, text_column))
    lines = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, "\n", -1)).alias("paragraph", "text"))
    windows = lines.select("*", F.explode(_windows(_words(F.col("text")))).alias("words")).where(F.size("words") > 0)
    judged = model.transform(windows.withColumn("terms", terms(F.col("words")))).select(
        "doc_id", "paragraph", "text", "words", F.get(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int")).alias("family"),
        F.array_max(vector_to_array("probability")).alias("chance"),
    )
    likely = judged.where((F.col("family") != UNKNOWN) & (F.col("chance") > limit))
    confirmed = likely.withColumn("share", _wording(F.col("words"), F.col("family"))).where("share > 0")
    found = confirmed.groupBy("doc_id", "paragraph", "family").agg(F.max("chance").alias("chance"), F.max("share").alias("share"), F.first("text").alias("text"))
    return found.withColumnRenamed("doc_id", id_column)
