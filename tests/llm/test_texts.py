"""Classifiers, scans, shards and packing on small built corpora. All texts, insults and credentials are made up."""

import os
import random
import re
import textwrap
import time
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pytest

from riskqa.llm import labelled, licences, packing, quality, secrets, toxicity
from riskqa.llm.decontaminate import find_passages
from riskqa.llm.packing import Encoder, best_fit, pack_documents
from riskqa.llm.sharding import document_shards, kd_shards, number_rows
from tests.llm.rows import SCHEMA, invented_texts, odd_docs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


@pytest.mark.parametrize("slice_bytes", [1 << 20, 1_500])
def test_benchmark_passages_match_a_plain_search(spark, slice_bytes):
    texts = invented_texts(60)
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for t in texts]
    items = [(f"i{k}", " ".join(words[k][5:30]).upper()) for k in range(0, 40, 4)] + [("short", "Zwei, Wörter"), ("none", "?!"), ("null", None), ("x", "not in any text at all, so never found")]
    docs = odd_docs(spark, [*texts, "hier sind zwei wörter!"])
    found = find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), slice_bytes=slice_bytes).collect()
    for row in found:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        hit, names = set(), set()
        for name, text in items:
            item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
            n = min(10, len(item))
            for at in range(len(item) - n + 1 if n else 0):
                for i in range(len(own) - n + 1):
                    if own[i : i + n] == item[at : at + n]:
                        hit.update(range(i, i + n))
                        names.add(name)
        assert row.found.n_words == len(own)
        assert {i for s in row.found.spans for i in range(s["first"], s["last"] + 1)} == hit
        assert row.found["items"] == sorted(names)
    assert any(len(r.found["items"]) for r in found)


def labelled_corpus(spark, mark):
    """Ordinary texts; ``mark`` changes every fourth into one of the class to find."""
    rng = random.Random(1)
    texts = [t for t in invented_texts(900) if len(t) > 60]
    rows = [(i, mark(t, rng) if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(10_000, None), (10_001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2], 1 - r[2]) for r in rows], "doc_id bigint, toxic int, quality int")
    return docs, labels.filter(~labelled.held_out("doc_id", 4, 2)), {r[0]: r[2] for r in rows if crc32(str(r[0]).encode()) % 4 == 2}


def test_toxic_texts_are_told_on_held_out_rows(spark):
    insult = lambda text, rng: " ".join(w if rng.random() > 0.04 else rng.choice(["dumbo", "blockhead"]) for w in f"dumbo {text}".split())
    docs, labels, held = labelled_corpus(spark, insult)
    model = toxicity.train_toxicity(labelled.sample(docs, labels, "toxic", 400))
    scores = {r.doc_id: r.toxicity for r in toxicity.find_toxic_passages(docs, model).collect()}
    assert np.mean([(scores[i].score >= 0.3) == bool(y) for i, y in held.items()]) > 0.95
    assert scores[10_000].score == scores[10_001].score < 0.3


def test_maximal_runs_hold_the_best_segment():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 30)
        hits = [(i, rng.choice([0.4, 1.0, 3.0])) for i in range(n) if rng.random() < 0.3]
        scores = [dict(hits).get(i, toxicity.DRIFT) for i in range(n)]
        best = max((sum(scores[a:b]) for a in range(n) for b in range(a + 1, n + 1)), default=0)
        runs = toxicity.maximal_runs(hits)
        assert all(abs(sum(scores[a : b + 1]) - s) < 1e-9 for a, b, s in runs)
        assert not hits or abs(max(s for *_, s in runs) - best) < 1e-9


@pytest.mark.parametrize("dense", [0, 60_000])
def test_maximal_runs_of_a_long_text_take_linear_time(dense):
    hits = [(i, 1.0) for i in range(dense)] + [(dense + 4 * i, 1.0) for i in range(1, 60_000)]
    began = time.process_time()
    assert len(toxicity.maximal_runs(hits)) == 59_999 + bool(dense)
    assert time.process_time() - began < 5


def test_bad_texts_are_told_on_held_out_rows(spark):
    docs, labels, held = labelled_corpus(spark, lambda text, rng: " | ".join(w.upper() + rng.choice(["!!", "$$$"]) for w in text.split()))
    model = quality.train_quality(labelled.sample(docs, labels, "quality", 400))
    scores = {r.doc_id: r.quality for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] < 0.3) == bool(y) for i, y in held.items()]) > 0.95
    assert 0 <= scores[10_000] == scores[10_001] <= 1


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(2)
    key = lambda n, letters: "".join(rng.choices(letters, k=n))
    hexadecimal = key(40, "0123456789abcdef")
    texts = [f'é Token = "{hexadecimal}" end', "password: token : abcdefgh", "AKIA" + "Z" * 16 + " AKIA" + "Z" * 15, "thisisonlyalongwordofplainenglishtext here", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert spans == {0: [("assign", 2, 51), ("hex", 11, 51)], 1: [], 2: [("access", 0, 20)], 3: [], 4: [], 5: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean == {0: 'é [secret]" end', 1: texts[1], 2: "[secret]" + texts[2][20:], 3: texts[3], 4: None, 5: ""}


def test_random_strings_are_told_from_long_words(spark):
    rng = random.Random(3)
    syllables = ["the", "ing", "tion", "er", "ment", "Au", "ver", "keit"]
    strings = ["".join(rng.choices(secrets.ALPHABETS["base64"][:62], k=40)) if i % 2 else "".join(rng.choices(syllables, k=13))[:40].ljust(32, "e") for i in range(200)]
    docs = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(strings)], "doc_id bigint, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if [s.kind for s in r.secrets] == ["random"]}
    assert sum(i % 2 for i in found) >= 85 and sum(1 - i % 2 for i in found) <= 5


@pytest.mark.parametrize("letters", [ascii_lowercase, ascii_uppercase, ascii_letters])
def test_keys_of_letters_and_digits_are_told_from_long_words(spark, letters):
    rng = random.Random(9)
    keys = ["".join(rng.choices(letters + digits, k=64)) for _ in range(200)]  # made up for the test
    words = ["".join(rng.choices(["the", "ing", "tion", "er", "ment", "ver", "keit"], k=24))[:64] for _ in range(200)]
    docs = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(keys + words)], "doc_id bigint, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.secrets}
    assert sum(i < 200 for i in found) >= 170 and sum(i >= 200 for i in found) <= 10


@pytest.mark.parametrize("n_words", [0, 300])
def test_a_key_is_found_without_others_of_its_kind(spark, n_words):
    rng = random.Random(10)
    made = ("".join(rng.choices(secrets.ALPHABETS["base32"], k=64)) for _ in range(100))  # made up for the test
    key = next(k for k in made if 0.1 < secrets.randomness(k)[1] < 0.4)
    words = ["".join(rng.choices(["THE", "ING", "TION", "ER", "MENT"], k=24))[:60] + "2345" for _ in range(n_words)]
    docs = spark.createDataFrame([(i, s) for i, s in enumerate([key, "THISISONLYALONGLINEOFPLAINENGLISHTEXT2", *words])], "doc_id bigint, text string")
    assert [r.doc_id for r in secrets.find_secrets(docs).collect() if r.secrets] == [0]


def test_copies_of_a_string_do_not_move_the_thresholds(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=40)) for _ in range(400)]  # made up for the test
    middling = next(k for k in keys if 0.3 < secrets.randomness(k)[1] < 0.35)
    high = next(k for k in keys if 0.6 < secrets.randomness(k)[1] < 0.65)
    words = ["ABBA" * 10 + "C" * i for i in range(7)] * 5
    once = spark.createDataFrame([(k,) for k in keys + words], "text string")
    for copied in (middling, high):
        assert secrets.least_p_values(once.union(spark.createDataFrame([(copied,)] * 2_000, "text string"))) == secrets.least_p_values(once)


def test_licence_notices_are_named(spark):
    texts = [f"{t}\nReleased under the MIT License.\nmore" for t in invented_texts(30)] + ["nothing here\nLicensed under CC BY-NC 4.0."]
    found = licences.find_licences(odd_docs(spark, texts)).filter("doc_id is not null").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, "mit") for i in range(30)} | {(30, 1, "cc-by-nc")}


def test_wrapped_licence_headers_are_named(spark):
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by", "the Free Software Foundation, either version 3 of the License, or"]
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions", "are met:"]
    both = ["Part of", "This work is licensed under the GNU General Public License, version 3.", "Released under the MIT License.", "You are here"]
    texts = ["\n".join(["x = 1", *(mark + line for line in own), "y = 2"]) for own in (gpl, bsd) for mark in ("", " * ", "# ", "REM ")] + ["\n".join(both)]
    docs = spark.createDataFrame(list(enumerate(texts + invented_texts(60))), "doc_id bigint, text string")
    # What follows a known notice on further lines may read like one, but names no family
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).filter("family != 'unknown'").collect())
    assert found == [(i, 1, "gpl" if i < 4 else "bsd") for i in range(8)] + [(8, 1, "gpl"), (8, 2, "mit")]


# Usual headers of source files and web pages, most of them longer than what the scan learns from
HEADERS = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "gpl": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one there.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}
OTHERS = [
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appears.",
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "SPDX-License-Identifier: MIT",
]


@pytest.mark.parametrize("width", [10_000, 72])
def test_related_licences_are_told_apart(spark, width):
    texts = ["x = 1\n" + "\n".join(f"# {line}" for line in textwrap.wrap(t, width)) for t in [*HEADERS.values(), *OTHERS]]
    docs = spark.createDataFrame(list(enumerate(texts + invented_texts(60))), "doc_id bigint, text string")
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect())
    first = [(i, family) for i, paragraph, family in found if paragraph == 1]
    assert first == list(enumerate([*HEADERS, *["unknown"] * len(OTHERS)]))
    assert all(family == "unknown" for _, paragraph, family in found if paragraph > 1)


def test_short_notices_of_rare_words_are_judged(spark):
    docs = spark.createDataFrame(list(enumerate(["a photo\nCC BY-SA 4.0.\nof a hill", *invented_texts(60)])), "doc_id bigint, text string")
    assert [(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect()] == [(0, 1, "unknown")]


def test_equal_texts_share_a_shard(spark, tmp_path):
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdé ", k=rng.randint(1, 900))) for _ in range(2_000)]
    rows = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts + texts[:600] + [None, "", None])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    out = document_shards(spark, str(tmp_path)).toPandas()
    assert len(out) == len(rows) and out.groupby("text_crc32").shard.nunique().max() == 1
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 500), rng.random(), rng.random()) for i in range(6_000)]
    rows += [(10_000 + i, 100, 0.5, None) for i in range(2_500)]  # one text with a large share of all rows
    table = spark.createDataFrame(rows, "id bigint, size bigint, x double, y double").selectExpr("*", "if(id < 10000, id div 2, -1) as text")
    table = table.withColumns({"x": table.text % 97 / 97.0})
    clashing = table.drop("y").selectExpr("*", "id as axis", "id as cut", "id as own", "id as slice", "id as before")
    out = number_rows(kd_shards(clashing, ["x"], 5, weight="size", text_hash="text", row_key="id"), "shard", "id", 7).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert all((out[c] == out.id).all() for c in ("axis", "cut", "own", "slice", "before"))
    assert len(out) == len(rows) and len(sizes) == 5 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(own) == list(range(len(own))) for _, own in out.groupby("shard").slot)
    assert out[out.text >= 0].groupby("text").shard.nunique().max() == 1
    assert kd_shards(table.limit(0), ["x"], 5, weight="size", text_hash="text", row_key="id").count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(6)
    for _ in range(50):
        lengths = sorted((rng.randint(1, 64) for _ in range(rng.randint(0, 80))), reverse=True)
        room, expected = [], []
        for length in lengths:
            fitting = [r for r in room if r >= length]
            expected.append(min(fitting) if fitting else 64)
            if fitting:
                room.remove(min(fitting))
            room.append(expected[-1] - length)
        assert [64 - at for at in best_fit(lengths, 64)[1]] == expected


@needs_tokenizer
def test_rows_without_an_id_are_packed_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 2_000)
    docs = spark.createDataFrame([(None, "the same text")] * 2_000, "doc_id bigint, text string")
    groups = pack_documents(docs, TOKENIZER).selectExpr("sequence_id >> 32 as g").groupBy("g").count().collect()
    assert len(groups) == 15 and sum(r["count"] for r in groups) == 2_000 and max(r["count"] for r in groups) < 250


@needs_tokenizer
def test_packed_pieces_are_the_tokenizers_ids(spark):
    docs = odd_docs(spark, [*invented_texts(40), "word " * 5_000, "a \n  b<|endoftext|> c", "it's  10²　ok "])
    out = pack_documents(docs, TOKENIZER, window=256).toPandas()
    coder = Encoder(open(TOKENIZER, encoding="utf-8").read())
    text = {r.doc_id: r.text for r in docs.collect()}
    for (doc, _), own in out[out.doc_id.notna()].drop_duplicates(["doc_id", "start"]).sort_values("start").groupby(["doc_id", "doc_tokens"]):
        assert b"".join(own.ids) == coder.whole(text[doc] or "") + b"\1\0\0\0"
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 256 and own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
