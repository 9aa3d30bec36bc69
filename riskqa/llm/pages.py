"""Main text of web pages: the article, without what surrounds it.

A page's tags form a tree. Every paragraph earns points for its length and its commas, less the share of its text that lies in
links, and passes them to the elements around it, halved at every step. The element with most points holds the article; elements
beside it that read like text belong to it as well. Parts that say what they are (menus, footers, forms, comments and the like)
are left out beforehand.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table

# Elements that never hold text of the article.
NO_TEXT = set("""
    applet aside audio button canvas datalist dialog embed footer frame frameset head iframe input map math menu meter nav
    noembed noframes noscript object optgroup option output progress script select style svg template textarea title video
""".split())
# Their content is no markup; the first end tag of the same name closes them.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noembed", "noframes", "xmp", "template"}
NO_END = set("area base br col embed frame hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; all others begin a block of their own.
INLINE = set("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr
""".split())
PARAGRAPH_ENDS = set("""
    address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup hr main menu nav ol p pre search section table ul
""".split())
# An open element of the group ends when one of the same group begins, within the nearest of the elements named after it.
SAME_LEVEL = [
    ({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table"}), ({"td", "th"}, {"tr", "table"}),
    ({"thead", "tbody", "tfoot"}, {"table"}), ({"option"}, {"select"}),
]
# Words in a class or id that name what surrounds an article.
AROUND = set("""
    ad ads adsense advert advertisement advertising advertorial banner breadcrumb breadcrumbs captcha comment comments
    consent cookie cookies disclaimer discussion disqus dropdown feedback footer gdpr hidden login masthead menu menubar
    modal nav navbar navigation newsletter notice notices notification offcanvas overlay pager pagination paywall popup popover promo
    promoted promotion recommendations recommended related replies respond rss share sharing shoutbox sidebar signup skip skyscraper
    social sponsor sponsored subscribe subscription tags toolbar tooltip topbar widget widgets
""".split())
AROUND_STARTS = ("advert", "adsby", "breadcrumb", "comment", "cookie", "navbar", "newsletter", "popup", "sidebar", "sponsor", "subscri")
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar tooltip".split())
# Names of the article itself; they outweigh words of the list above in the same class or id.
ARTICLE = re.compile(r"\b(article|post|entry|story|main|page)[-_]?(body|content|text)\b|\bmain\b", re.I)

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[\"'=])*+)>")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "with-sidebar" tells what stands beside or inside the element.
BESIDE_NAMES = re.compile(r"\b(has|with|no|without)[-_][\w-]+", re.I)

# A block needs this share of its text in links, and so many links, to count as a menu.
MENU_SHARE, MENU_LINKS = 0.6, 2
# Elements beside the article's belong to it from this share of its points on, single paragraphs from so many characters on.
BESIDE, SENTENCE = 0.1, 60
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements whose text is a paragraph for the element around them; text right inside any other is a paragraph of that element.
PARAGRAPHS = HEADINGS | set("address blockquote caption dd dt figcaption li p pre summary td th".split())


class Element:
    """An element of a page, with the text blocks and elements in it counted from the page's start."""

    __slots__ = ("name", "parent", "out", "around", "titled", "first", "last", "chars", "linked", "links", "points", "earned", "block")

    def __init__(self, name: str, parent: Element | None, out: bool, around: bool, first: int):
        self.name, self.parent, self.out, self.around = name, parent, out, around
        self.titled = name in ("h1", "main")
        self.first = self.last = first
        self.chars = self.linked = self.links = 0
        self.points = self.earned = 0.0  # from the paragraphs within, and as a paragraph
        self.block = parent.block if parent and name in INLINE else self  # the innermost element that is not part of a line


def says_around(written: str) -> bool:
    """Whether these attributes say that an element is not part of an article."""
    has = {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(written)}
    if "hidden" in has or has.get("aria-hidden", "").lower() == "true" or has.get("role", "").lower() in ROLES:
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", has.get("style", ""), re.I):
        return True
    names = BESIDE_NAMES.sub("", f"{has.get('class', '')} {has.get('id', '')}")
    parts = [p.lower() for p in NAME_PARTS.findall(names)]
    return not ARTICLE.search(names) and any(p in AROUND or p.startswith(AROUND_STARTS) for p in parts)


class Page:
    """The elements and text blocks of a page. Broken markup is read as browsers do where that matters for text."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.elements = [Element("", None, False, False, 0)]
        self.open = self.elements[0]
        self.named: dict[str, int] = {}  # open elements by name
        self.line: list[str] = []
        self.link: Element | None = None
        self.linked = 0
        self.read(html)
        while self.open.parent:
            self.close()
        self.end_block()
        self.open.last = len(self.blocks)

    def read(self, html: str) -> None:
        at = 0
        while True:
            tag = html.find("<", at)
            self.add_text(html[at : tag if tag >= 0 else len(html)])
            if tag < 0:
                return
            if html.startswith("<!--", tag):
                end = html.find("-->", tag + 2)
                at = end + 3 if end >= 0 else len(html)
            elif found := TAG.match(html, tag):
                at = found.end()
                name = found[2].lower()
                if found[1]:
                    self.end_tag(name)
                    continue
                self.start_tag(name, found[3])
                if name in RAW:
                    end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                    at = end.start() if end else len(html)
            elif html.startswith(("<!", "<?", "</"), tag):
                end = html.find(">", tag)
                at = end + 1 if end >= 0 else len(html)
            elif html[tag + 1 : tag + 2].isalpha() and html.find(">", tag) < 0:
                return  # the page breaks off inside a tag
            else:
                self.add_text("<")
                at = tag + 1

    def add_text(self, text: str) -> None:
        if text and not self.open.out:
            self.line.append(text)
            if self.link:
                self.linked += len(text)

    def start_tag(self, name: str, written: str) -> None:
        if name in PARAGRAPH_ENDS and self.named.get("p"):
            self.end_tag("p")
        for group, within in SAME_LEVEL:
            if name in group:
                self.end_group(group, within)
        if name not in INLINE:
            self.end_block()
        elif name == "br":
            self.add_text(" ")
        if name in NO_END:
            return
        if name == "a":
            self.end_tag("a")
        out = self.open.out or name in NO_TEXT or name == "header" and not (self.named.get("article") or self.named.get("main"))
        around = name == "form" or bool(written) and name not in ("html", "body", "article", "main") and says_around(written)
        own = Element(name, self.open, out or around and name in INLINE, around, len(self.blocks))
        self.named[name] = self.named.get(name, 0) + 1
        self.elements.append(own)
        self.open = own
        if name == "a" and "href" in written.lower():
            self.link = own
            own.links = 1

    def end_group(self, group: set[str], within: set[str]) -> None:
        if not any(self.named.get(g) for g in group):
            return
        own = self.open
        while own.parent and own.name not in within:
            if own.name in group:
                while self.open is not own:
                    self.close()
                self.close()
                return
            own = own.parent

    def end_tag(self, name: str) -> None:
        if name == "br":
            self.add_text(" ")
        if name == "a":
            self.link = None
        own = self.open
        while name in INLINE and own.name in INLINE and own.name != name and own.parent:
            own = own.parent
        # The end of a bold or linked passage ends no paragraph or article that began within it
        if not self.named.get(name) or name in INLINE and own.name != name:
            return
        while self.open.name != name:
            self.close()
        self.close()

    def close(self) -> None:
        own = self.open
        if own.name not in INLINE:
            self.end_block()
        if own is self.link:
            self.link = None
        own.last = len(self.blocks)
        self.named[own.name] -= 1
        self.open = own.parent

    def end_block(self) -> None:
        """The text since the last block becomes one, in the innermost open element that is not part of a line."""
        if not self.line:
            return
        text = " ".join(unescape("".join(self.line)).split())
        self.line.clear()
        if text:
            holder = self.open.block
            holder.chars += len(text)
            holder.linked += min(self.linked, len(text))
            points = (1 - min(self.linked / len(text), 1)) * (1 + len(text) / 100 + sum(map(text.count, ",،、，")))
            if holder.name in PARAGRAPHS:
                holder.earned += points
            else:
                holder.points += points / 2
            self.blocks.append(text)
        self.linked = 0


def main_text(html: str | None) -> str:
    """The page's article: its blocks of text in page order, with an empty line between them; empty if there is none."""
    page = Page(html or "")
    # Elements come after those around them, so one pass from the end adds everything up
    for own in reversed(page.elements):
        # An element around the page's title is no form or sidebar, whatever it is called
        own.out = own.out or own.around and not own.titled
        if own.parent and not own.out:
            own.parent.titled |= own.titled
            own.parent.chars += own.chars
            own.parent.linked += own.linked
            own.parent.links += own.links
            own.parent.points += (own.points + own.earned) / 2
    for own in page.elements[1:]:
        own.out = own.out or own.parent.out
    inside = [e for e in page.elements if not e.out]
    best = max(inside, key=lambda e: e.points * (1 - e.linked / max(e.chars, 1)))
    kept = [marked_article(best) or best]
    if kept == [best] and best.parent and best.name not in ("article", "main"):
        kept = article_parts(best, [e for e in inside if e.parent is best.parent])
    take = bytearray(len(page.blocks))
    for own in kept:
        take[own.first : own.last] = b"\1" * (own.last - own.first)
    for own in page.elements:
        if own.out or own not in kept and is_menu(own):
            take[own.first : own.last] = bytes(own.last - own.first)
    return "\n\n".join(compress(page.blocks, take))


def marked_article(own: Element) -> Element | None:
    """The outermost ``article`` around an element, or else the outermost ``main``."""
    found = {}
    while own.parent:
        found[own.name] = own
        own = own.parent
    return found.get("article") or found.get("main")


def article_parts(best: Element, beside: list[Element]) -> list[Element]:
    """The best element and those beside it that read like text, with the headings right before them and the title."""
    kept: list[Element] = []
    last = None
    for own in reversed(beside):
        text = own.linked < own.chars / 4 and (own.points >= BESIDE * best.points or own.name in PARAGRAPHS and own.chars >= SENTENCE)
        heads = own.name == "h1" or own.name in HEADINGS and kept and kept[-1].name not in HEADINGS and kept[-1] is last
        if own is best or text or heads:
            kept.append(own)
        last = own
    return kept


def is_menu(own: Element) -> bool:
    return own.name not in INLINE and own.links >= MENU_LINKS and own.linked > MENU_SHARE * own.chars


def extract_text(pages: DataFrame, *, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the text column ``into``, the article of each page; empty for null, empty and textless pages.

    Character references are decoded, white space inside a block becomes one space, and nothing of the article is cut off. An
    existing column ``into`` is replaced.
    """
    return add_column(pages, html, into, "string", lambda column: [main_text(h) for h in column.to_pylist()])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
