"""Near duplicates, repeated passages and close vectors against brute-force versions."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from corpus_pipeline import keep_one_copy
from riskqa.llm.graph import components, deal_tiles
from riskqa.llm.passages import remove_repeated_passages
from riskqa.llm.simhash import near_duplicates
from riskqa.llm.vectors import near_duplicate_vectors
from tests.llm.rows import SCHEMA, invented_texts, odd_docs


def smallest_reachable(nodes, links):
    """The smallest node connected to each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_every_pair_of_a_group_meets_in_one_tile(spark):
    rows = spark.createDataFrame([("big", i) for i in range(25)] + [("small", i) for i in range(3)] + [("one", 1)], "g string, i bigint")
    met = {}
    for (g, _), own in deal_tiles(rows, ["g"], "i", tile_rows=4).toPandas().groupby(["g", "tile"]):
        both, left, right = (own[own.side == s].i.tolist() for s in range(3))
        pairs = [(a, b) for a in left for b in right] + [(a, b) for a in both for b in both if a < b]
        for pair in pairs:
            met[g, *sorted(pair)] = met.get((g, *sorted(pair)), 0) + 1
    assert met == {("big", a, b): 1 for a in range(25) for b in range(a + 1, 25)} | {("small", a, b): 1 for a in range(3) for b in range(a + 1, 3)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_all_pairs(spark):
    texts = invented_texts(80)
    texts += [t + " Tail" for t in texts[:20]] + ["A  b\nC d", "a b c d", "ß ß ß ß ß"]
    docs = odd_docs(spark, texts)
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    prints = sorted({p for _, p in rows})
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    root = smallest_reachable(prints, links)
    smallest = {}
    for doc, p in rows:
        if doc is not None:
            smallest[root[p]] = min(doc, smallest.get(root[p], doc))
    expected = sorted(((doc, p, smallest.get(root[p])) for doc, p in rows), key=str)
    found = sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == expected
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, keep_one_copy(spark, docs, "").collect()), key=str) == [(1, a), (3, c), (None, b)]


@pytest.mark.parametrize("window", [50, 12])
def test_removed_passages_match_a_plain_scan(spark, window):
    texts = invented_texts(120) + ["same " * 130, "same " * 130 + "end", "So ist es"]
    docs = odd_docs(spark, texts)
    first, expected = {}, set()
    for doc, text in sorted({(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None}):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        stays = [True] * len(words)
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), doc) < doc:
                stays[at : at + window] = [False] * window
        kept = " ".join(w for w, s in zip(words, stays, strict=True) if s)
        expected.add((doc, len(words), stays.count(False), hashlib.sha256(kept.encode()).hexdigest()))
    found = remove_repeated_passages(docs, window=window, into="found").collect()
    told = {(r.doc_id, r.found.n_words, r.found.n_removed, hashlib.sha256(r.found.kept.encode()).hexdigest()) for r in found}
    assert len(found) == docs.count()
    assert {t for t in told if t[0] is not None} == expected
    assert [t[2] for t in told if t[0] is None] == [0]


def test_close_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.09).tolist(), i % 3 or None) for i in range(240)]
    rows += [(240, rows[1][1], 1), (241, None, 1), (242, [0.0] * 16, 1), (243, [float("nan")] * 16, 1), (244, [1.0, None], 1), (245, [], 1), (246, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    fit = {i: (np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if l and (i < 241 or i == 246)}
    links = [(a, b) for a in fit for b in fit if a < b and fit[a][1] == fit[b][1] and len(fit[a][0]) == len(fit[b][0]) and fit[a][0] @ fit[b][0] >= 0.98]
    assert len(links) > 100
    root = smallest_reachable([r[0] for r in rows], links)
    expected = sorted((i, sum(i in pair for pair in links), root[i], root[i] == i) for i, *_ in rows)
    assert sorted(map(tuple, near_duplicate_vectors(vectors).collect())) == expected
