"""Fill-in-the-middle texts against a plain version, and the exact way back."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskqa.llm.middle import documents_with_moved_middles, fill_in_middle, restore_texts
from tests.llm.rows import SCHEMA, invented_texts, odd_docs


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", n, None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return "spm", n, low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", n, low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented_texts(200) + ["é", "日本語のテキスト", "a<", "<", "<P", "S><M", "P>", "holds <M> itself", "🙂" * 9, "é🙂\r\n\0x" * 300_000, "x" * 5_000_000]
    return odd_docs(spark, texts)


def test_pieces_move_as_in_a_plain_version(docs):
    forms = set()
    for r in fill_in_middle(docs, into="found").collect():
        assert tuple(r.found) == plainly(r.doc_id, r.text), r.doc_id
        assert r.score is None or r.score in ("mine", "x")
        forms.add(r.found.form)
    assert forms == {"plain", "psm", "spm"}


def test_texts_are_restored_from_output_and_form(docs):
    made = fill_in_middle(docs).select("text", "fim.output", "fim.form")
    back = restore_texts(made, output="output", form="form")
    assert back.count() == docs.count()
    assert back.filter(F.col("restored") != F.coalesce("text", F.lit(""))).count() == 0


def test_an_empty_table_stays_empty(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


def test_job_gives_checksums_of_both_texts(spark, docs, tmp_path):
    docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in documents_with_moved_middles(spark, str(tmp_path)).collect():
        form, n, prefix, middle, output = plainly(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(texts[r.doc_id]))
