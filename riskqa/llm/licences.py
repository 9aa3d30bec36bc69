"""Licence notices in documents, by family.

A logistic regression over hashed words and word pairs, trained on known notices and on ordinary paragraphs of the corpus,
names the family of a paragraph. A family only stands if its probability exceeds what ordinary paragraphs reach and if the
paragraph holds most of one of the family's notices; a paragraph that reads like a notice but fails either test is
``unknown``. Everything here is DataFrame and MLlib operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import read_table, saved

# Public notices that name each licence family, and some that name none of them.
NOTICES = {
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "Released into the public domain under CC0 1.0 Universal."],
    "unknown": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications.",
        "Use of this source code is governed by a license that can be found in the LICENSE file.",
        "This file is distributed under the same license as the package. See the license for details.",
        "SPDX-License-Identifier: see the license file.",
    ],
}
NONE, UNKNOWN = "none", "unknown"
# Words that only short references to a licence hold; a paragraph with one is reported whatever the model makes of it.
REFERENCES = ("spdx-license-identifier", "style license", "style licence")
WORD = "[a-z0-9]+(?:[.-][a-z0-9]+)*"
# Words that start a comment line in batch files and m4; other comment marks hold no letters.
COMMENT_WORDS = ("rem", "dnl")
# Marks and words at either end of a line among which its outer two words are.
LINE_END = 4
# Ordinary paragraphs to train on, and as many again to calibrate with.
SAMPLE_PARAGRAPHS = 2_000
FEATURES = 1 << 12
# Word pairs of a notice that a paragraph must hold, as a share of them, to confirm the family.
SIMILARITY = 0.6
# Share of ordinary paragraphs that may exceed the least probability of a family.
FALSE_SHARE = 0.01


def words(text: Column) -> Column:
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return reduce(F.array_remove, COMMENT_WORDS, found)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, computed once a row: the optimizer copies no generated column into what uses it."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def pairs(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    rest = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    return computed_once(words, lambda w: F.zip_with(F.slice(w, 1, rest(w)), F.slice(w, 2, rest(w)), lambda a, b: F.concat(a, F.lit(" "), b)))


def notices(spark: SparkSession) -> DataFrame:
    """``family``, ``text``, ``words`` and distinct ``pairs`` of each known notice."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, texts in NOTICES.items() for text in texts]
    known = spark.range(1).select(F.explode(F.array(*rows)).alias("n")).select("n.*").withColumn("words", words(F.col("text")))
    return known.withColumn("pairs", F.array_distinct(pairs(F.col("words"))))


def continues(before: Column, line: Column, telling: list[str]) -> Column:
    """Whether a notice runs on from one line to the next: the words around the break are all neighbours in some notice."""
    last = F.slice(F.concat(F.array(F.lit(""), F.lit("")), words(F.substring_index(F.rtrim(before), " ", -LINE_END))), -2, 2)
    first = F.slice(words(F.substring_index(F.ltrim(line), " ", LINE_END)), 1, 2)
    around = lambda a, b: F.forall(pairs(F.concat(F.array_remove(a, ""), b)), lambda p: p.isin(telling))
    return computed_once(last, lambda a: (F.get(a, F.lit(1)) != "") & computed_once(first, lambda b: (F.size(b) > 0) & around(a, b)))


def paragraphs(docs: DataFrame, doc_id: str, text: str, telling: list[str]) -> DataFrame:
    """``doc_id``, ``paragraph`` (its first line, from 0) and ``text`` in lower case of every line, with the lines that continue its notice."""

    def joined(lines: Column) -> Column:
        # A line that starts a paragraph brings its number along
        start = lambda line, i: F.concat(F.lit("\n"), i.cast("string"), F.lit(":"), line)
        goes_on = lambda line, i: (i > 0) & continues(F.get(lines, i - 1), line, telling)
        return F.array_join(F.transform(lines, lambda line, i: F.when(goes_on(line, i), F.concat(F.lit(" "), line)).otherwise(start(line, i))), "")

    numbered = F.split(computed_once(F.split(F.lower(text), "\n"), joined), "\n")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.explode(numbered).alias("line")).filter("line != ''")
    number = F.substring_index("line", ":", 1)
    return rows.select("doc_id", number.cast("int").alias("paragraph"), F.substring("line", F.length(number) + 2, F.length("line")).alias("text"))


def terms(rows: DataFrame) -> DataFrame:
    return rows.withColumn("terms", F.concat("words", "pairs"))


def train_licences(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> tuple[PipelineModel, list[str], float]:
    """The model, its classes in order, and the least probability of a family.

    Trains on the known notices and on ``SAMPLE_PARAGRAPHS`` paragraphs without one, chosen by hashes of id and text.
    """
    known = notices(docs.sparkSession)
    share = max(1, docs.count() // SAMPLE_PARAGRAPHS)  # some documents, then some of their paragraphs
    some = docs.filter(F.pmod(F.xxhash64(doc_id), F.lit(share)) == 0)
    lines = some.select(F.explode(F.split(text, "\n")).alias("text")).filter(~F.lower("text").rlike("licen[cs]e|public domain|permission|redistribut"))
    ordinary = lines.orderBy(F.xxhash64("text"), "text").limit(2 * SAMPLE_PARAGRAPHS).withColumn("words", words(F.col("text")))
    ordinary = saved(ordinary.withColumn("pairs", pairs(F.col("words"))).select(F.lit(NONE).alias("family"), "text", "words", "pairs"))
    half = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)) == 0
    # A notice weighs as much as all ordinary paragraphs divided by the notices
    n = max(1.0, ordinary.count() / 2 / sum(map(len, NOTICES.values())))
    train = known.withColumn("weight", F.lit(n)).unionByName(ordinary.filter(half).withColumn("weight", F.lit(1.0)))
    train = saved(terms(train).coalesce(1))  # a few thousand rows
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    index = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    fit = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(hashing.transform(index.transform(train)))
    model = PipelineModel([hashing, fit])
    rest = with_family(model.transform(terms(ordinary.filter(~half))), index.labels)
    top = rest.agg(F.percentile("probability", F.lit(1 - FALSE_SHARE))).first()[0]  # of a bounded sample
    return model, index.labels, max(0.5, min(top or 0.0, 0.95))


def with_family(scored: DataFrame, classes: list[str]) -> DataFrame:
    """The likeliest licence family of each row and its ``probability``."""
    families = [(i, c) for i, c in enumerate(classes) if c != NONE]
    chances = with_once(scored, chances=vector_to_array("probability"))
    best = F.array_max(F.array(*(F.struct(F.get("chances", F.lit(i)).alias("p"), F.lit(c).alias("family")) for i, c in families)))
    return with_once(chances, best=best).withColumns({"family": F.col("best.family"), "probability": F.col("best.p")}).drop("best", "chances", "rawPrediction", "prediction", "features")


def find_licences(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per paragraph that reads like a licence notice.

    ``doc_id``, ``paragraph`` (first line, from 0), ``family`` or ``unknown``, the family's ``probability`` and ``similarity``,
    the share of a notice's word pairs that the paragraph holds. Null and empty texts have no paragraphs; repeated rows
    give repeated results. A paragraph is a line, or several over which a notice is wrapped, as in comments. The model judges
    every paragraph that has two neighbouring words in common with a notice or refers to a licence in short.
    """
    model, classes, least = train_licences(docs, doc_id=doc_id, text=text)
    known = notices(docs.sparkSession).select("family", "pairs").collect()
    telling = sorted({p for row in known for p in row["pairs"]})
    refers = reduce(or_, (F.col("text").contains(r) for r in REFERENCES))
    lines = with_once(paragraphs(docs, doc_id, text, telling), words=words(F.col("text")))
    # Without a known pair, what the model says of a few words rests on those whose hashes collide with a notice's
    lines = with_once(lines, pairs=pairs(F.col("words"))).filter(F.exists("pairs", lambda p: p.isin(telling)) | refers)
    found = with_family(model.transform(terms(lines)), classes)
    held = lambda row: F.size(F.array_intersect("pairs", F.array(*map(F.lit, row["pairs"])))) / len(row["pairs"])
    fits = with_once(found, fits=F.array(*(F.struct(held(r).alias("share"), F.lit(r["family"]).alias("of")) for r in known)))
    own = F.array_max(F.transform(F.filter("fits", lambda n: n["of"] == F.col("family")), lambda n: n["share"]))
    similar = with_once(fits, similarity=own, closest=F.array_max("fits.share"))
    # Notices of related families differ in few words: the one that fits best has to be of the same family
    confirmed = (F.col("probability") >= least) & (F.col("similarity") >= SIMILARITY) & (F.col("similarity") >= F.col("closest"))
    notice = similar.filter((F.col("probability") >= least) | (F.col("similarity") >= SIMILARITY) | refers)
    return notice.select("doc_id", "paragraph", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "similarity")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
