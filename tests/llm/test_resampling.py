"""Drawing towards a target corpus against a plain version."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from riskqa.llm.resampling import draw_towards, weigh_documents
from tests.llm.rows import SCHEMA, invented_texts, odd_docs


def runs(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(own), [crc32(" ".join(own[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(own) - k + 1)]


def plainly(docs, target):
    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in (docs.values(), target))
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000))))
    rows, fit = {}, []
    for doc_id, text in docs.items():
        n, found = runs(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        fit += [(-score, doc_id)] if n >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(fit)[: 5 * len(fit) // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.mark.parametrize("head", [{}, {"head_words": 0, "paired_words": 0}, {"head_words": 30, "paired_words": 7}])
def test_weights_do_not_depend_on_the_broadcast_vocabulary(spark, head):
    texts = [*invented_texts(80), "Éin Wort, ein wort!", "日本 語 a1b2"]
    docs = odd_docs(spark, texts)
    target = spark.createDataFrame([(t,) for t in [*texts[3:9], None, ""]], "text string")
    rows = weigh_documents(docs, target, **head).collect()
    expected = plainly(dict(enumerate(r.text for r in rows)), [*texts[3:9], None, ""])
    assert [(r.importance.n_features, r.importance.weight) for r in rows] == [tuple(expected[i][:2]) for i in range(len(rows))]


def test_draw_matches_a_plain_version(spark):
    docs = dict(enumerate(invented_texts(900))) | {900: None, 901: "", 902: "?!"}
    target = invented_texts(20, seed=3)
    table = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(5)
    found = draw_towards(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == plainly(docs, target)


def test_odd_and_empty_tables_give_a_row_per_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    docs = odd_docs(spark, invented_texts(50))
    assert draw_towards(empty, docs).collect() == []
    found = draw_towards(docs.withColumnRenamed("score", "part"), empty).collect()
    assert len(found) == docs.count() and sum(r["rank"] is not None for r in found) == 2
