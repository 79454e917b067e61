"""Extracts the main text of web pages from their markup.

The text of the article (or main) element is taken, or of the whole body where a page has neither,
without navigation, headers, footers, sidebars, adverts, notices, forms, scripts and comments.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""", re.S)
RAW = re.compile(r"</(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>", re.I)
RAW_TAGS = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
DROPPED = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Classes, ids and roles of what surrounds the text. Whole names only: "no-sidebar" marks the text itself.
MARKS = set("""
    ad ads advert adverts advertisement sponsored promo banner ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper
    cookie cookies consent notice cookie-banner cookie-bar cookie-consent cookie-notice newsletter newsletter-signup popup modal
    menu nav navbar navigation main-menu main-nav main-navigation nav-menu site-nav site-navigation breadcrumb breadcrumbs
    sidebar footer header page-footer site-footer site-header
    comment comments replies disqus disqus-thread comment-list comments-area comments-section
    share social related share-buttons share-links social-icons social-links social-share related-articles related-links related-posts
    complementary contentinfo""".split())
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
BLOCKS = set("""address article aside blockquote body center details dialog dir div dl dd dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split())
LISTS, ROWS = {"ul", "ol", "menu", "dir"}, {"tr", "tbody", "thead", "tfoot"}
#: Elements that may lack an end tag: the tags that end them, and the elements that shield such tags within them.
IMPLIED = {"p": (BLOCKS, set()), "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "td": ({"td", "th"} | ROWS, {"table"}), "th": ({"td", "th"} | ROWS, {"table"}), "tr": (ROWS, {"table"})}


def marked(attributes: str) -> bool:
    """Whether a class, the id or the role is one of the marks."""
    return any(m[1].lower() in ("class", "id", "role") and not MARKS.isdisjoint(
        (m[2] or m[3] or m[4] or "").lower().replace("_", "-").split()) for m in ATTRIBUTE.finditer(attributes))


def main_text(html: str | None) -> str:
    """The blocks of the main text, one per line; white space within a block is one space."""
    html, found, rest = html or "", [], []  # blocks inside an article, and all others
    at, inside, skipped, depth, within, block = 0, 0, "", 0, 0, []  # within: articles open in what is skipped

    def flush() -> None:
        if text := " ".join(unescape("".join(block)).split()):
            (found if inside else rest).append(text)
        block.clear()

    while tag := TAG.search(html, at):
        if not skipped:
            block.append(html[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW_TAGS and not tag[1]:
            end = next((m for m in RAW.finditer(html, at) if m[1].lower() == name), None)
            at = end.end() if end else len(html)
        elif skipped:
            step = -1 if tag[1] else 1
            ends, shields = IMPLIED.get(skipped, ((), (skipped,)))
            if name in shields:
                depth += step
            if name in ("article", "main"):
                within += step
            # The article around it ends, or one begins after something that was never closed.
            out = name in ("article", "main") and (within < 0 if inside else not tag[1])
            if out or not depth or (depth == 1 and name in ends):
                skipped, at = "", tag.start()  # the tag counts for what follows
        elif not tag[1] and name not in VOID and (name in DROPPED or marked(tag[3])) and name not in ("body", "html", "article", "main"):
            flush()
            skipped, depth, within = name, 1, 0
        elif name in ("article", "main"):
            flush()
            inside = max(0, inside + (-1 if tag[1] else 1))
        elif name == "br":
            block.append(" ")
        elif name not in INLINE:
            flush()
    if not skipped:
        block.append(html[at:])
    flush()
    return "\n".join(found or rest)


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and text, which is empty for null html and pages without text. Every row
    is a page of its own, also where its page_id is null or repeated."""
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", text("html").alias("text"))
