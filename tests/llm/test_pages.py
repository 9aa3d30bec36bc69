"""Main text of pages of several builds. All pages are made up for the tests."""

import random
import time

import pytest

from riskqa.llm.pages import extract_text, main_text, page_texts

FIRST = "The river rose again last night, and the lower town, which had only just dried out, was under water by dawn."
SECOND = "Nobody was hurt, the mayor said, but the bridge, the school and the mill will stay closed until Friday."
SHORT = "More rain is expected."
ARTICLE = f"<h1>High water</h1><p>{FIRST}</p><p>{SHORT}</p><p>{SECOND}</p>"
TEXT = "\n\n".join(["High water", FIRST, SHORT, SECOND])
MENU = "<ul><li><a href='/a'>Home page</a></li><li><a href='/b'>All the news</a></li><li><a href='/c'>Weather, sport, more</a></li></ul>"
REMARK = "<p>I saw it from my window, and it was terrible, really terrible, worse than ten years ago, I think.</p>"

PAGES = {
    "marked": f"<body><header><h1>The Daily</h1>{MENU}</header><nav>{MENU}</nav><article>{ARTICLE}</article><footer>&copy; us, all rights reserved</footer>",
    "unmarked": f"<body><div>{MENU}</div><div class='x1'>{ARTICLE}</div><div>{MENU}</div><div>&copy; us</div></body>",
    "in parts": f"<main><section><h1>High water</h1><p>{FIRST}</p></section><section><p>{SHORT}</p></section><div><p>{SECOND}</p></div></main>",
    "beside": f"<h1>High water</h1><div class=post-body><p>{FIRST}<p>{SHORT}<p>{SECOND}</div><div id=comments><h2>Say it</h2>{REMARK * 9}</div>",
    "comments": f"<article>{ARTICLE}<section class='reader-comments'>{REMARK * 20}</section></article>",
    "notices": f"<div class='cookie-banner'>{REMARK}</div><div role=dialog>{REMARK}</div><div class='with-sidebar'>{ARTICLE}<aside>{REMARK}</aside></div>",
    "adverts": ARTICLE.replace("<p>", "<div class='ad-slot'><p>Buy two, get three, today only.</p></div><p>").join(["<article>", "</article>"]),
    "form": f"<form action='/'><div>{ARTICLE}</div><input value='x'><button>Send</button></form><form><p>{FIRST}</p></form>",
    "hidden": f"<article><p hidden>{FIRST}</p><p style='display: none'>{FIRST}</p>{ARTICLE}</article>",
    "menu inside": f"<article>{ARTICLE}{MENU}</article>",
    "scripts": f"<script>if (a<b) w('</p><p>{FIRST}')</script><style>p > a {{}}</style><article>{ARTICLE}<!-- <p>{FIRST}</p> --></article>",
    "old": f"<table><tr><td>{MENU}<td><h1>High water</h1>{FIRST}<br><p>{SHORT}<p>{SECOND}</table>",
    "misnested": f"<b><a name=top><article></b>{ARTICLE.replace('<p>', '<p><b>')}</article>",
    "breaks off": f"<article>{ARTICLE}</article><footer><a href='/imp",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone_is_kept(name):
    assert main_text(PAGES[name]) == TEXT


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("  \n", ""), ("<p></p>", ""), ("plain words", "plain words"), ("<p>One.", "One."),
    ("<article><p> a&nbsp;\n b &lt;i&gt; &#233;&eacute; &amp;amp; 1 < 2 <i>c</i>d<br>e</p></article>", "a b <i> éé &amp; 1 < 2 cd e"),
    ("<nav>only a menu</nav>", ""), ("<article><ul><li>one<li>two, <a href=x>three</a></ul><pre>x\n  y</pre></article>", "one\n\ntwo, three\n\nx y"),
])
def test_odd_pages_have_a_defined_text(html, text):
    assert main_text(html) == text


def test_long_broken_pages_take_linear_time():
    began = time.process_time()
    for part in ("<b><hr>text", "<div>", "<a href='x", "<!-- ", "<", "</", "<p a=\"", "<li><ul>", "<td><div>x", "&amp", "<script>"):
        main_text(part * 60_000)
    assert time.process_time() - began < 60


def test_nothing_of_a_long_article_is_dropped():
    rng = random.Random(1)
    parts = [" ".join(rng.choices(["rain", "river,", "mill", "dawn."], k=rng.choice([1, 5, 200]))) for _ in range(5_000)]
    assert main_text(f"<nav>{MENU}</nav><article>" + "".join(f"<p>{p}</p>" for p in parts) + "</article>") == "\n\n".join(parts)


def test_extraction_keeps_other_columns_and_rows(spark, tmp_path):
    rows = [(1, "u", PAGES["marked"], "mine"), (1, "u", PAGES["marked"], "mine"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text_ string")
    found = extract_text(pages, into="found").collect()
    assert [(r.page_id, r.text_, r.found) for r in found] == [(1, "mine", TEXT), (1, "mine", TEXT), (None, None, "")]
    assert extract_text(pages.limit(0)).count() == 0
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(r.n_chars for r in page_texts(spark, str(tmp_path)).collect()) == [0, len(TEXT), len(TEXT)]
