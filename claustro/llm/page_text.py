"""Main text of a web page: the stretch of the page with the best score.

Every word of a page scores one, every tag takes something off. What a tag costs is
learned from pages whose markup names their main text: tags seen around that text but
not in it cost most. One linear scan finds the contiguous stretch with the highest sum.
Where the page itself marks an article that holds most of its words, the stretch is that
article with all its lists, tables and captions.
Scripts, menus, forms, adverts and comments inside it are left out by their elements.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.corpus import table
from claustro.llm.hashing import text_slices

#: Pages with marked main text that the costs are learned from, at most about so many.
LABELLED_PAGES = 500
#: Words that a tag outweighs for each unit of log odds against its being inside main text; tags never seen.
WORDS_PER_LOG_ODDS, UNSEEN = 40.0, -1.0

_MARKUP = re.compile(r"<(?:!--|(script|style|noscript|template|svg|title)\b|[/!?a-z])", re.IGNORECASE)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in "script style noscript template svg title".split()}
_STOP = re.compile("""[>"']""")
_NAME = re.compile(r"</?\s*([a-z][a-z0-9-]*)", re.IGNORECASE)
_ROLE = re.compile(r"""(?:\s(?:class|id|role)\s*=\s*)("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Elements that never belong to the main text, and words in a class, id or role that say so.
LEFT_OUT = frozenset("aside button footer form iframe nav select textarea".split())
LEFT_OUT_ROLES = frozenset("ad ads advert advertisement banner breadcrumb comment comments complementary cookie cookies footer menu "
                           "navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split())
#: Elements that begin and end a block of text; the others run on within a line.
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that part words within a block.
GAPS = frozenset("br td th img option".split())
MAIN = ("article", "main")


def markup(html: str) -> Iterator[tuple[int, int, bool]]:
    """Where tags, comments and elements without text such as scripts lie: (begin, end, whether it is a tag), in one pass.

    A tag ends at the first '>' outside quotes. A page with quotes that never close has
    none such at some point; from there on the first '>' counts."""
    at, quotes, closed = 0, True, html.rfind(">")
    while m := _MARKUP.search(html, at):
        begin, end = m.start(), 0
        if m[0] == "<!--":
            end = html.find("-->", m.end()) + 3
            at = end if end > 2 else len(html)
        elif m[1]:
            close = _CLOSING[m[1].lower()].search(html, m.end())
            at = close.end() if close else len(html)
        elif begin > closed:
            return
        else:
            stop = m.end() if quotes else None
            while stop is not None and (found := _STOP.search(html, stop)):
                if found[0] == ">":
                    end = found.end()
                    break
                stop = html.find(found[0], found.end()) + 1 or None
            quotes = quotes and end > 0
            at = end or html.index(">", begin) + 1
            yield begin, at, True
            continue
        yield begin, at, False


def pieces(html: str) -> list[tuple[str, str]]:
    """The page as (tag, text): '' and a text, or the name of a tag, '/' before it if it closes, and ''.

    Comments, scripts and the like are gone, as are elements that LEFT_OUT or
    LEFT_OUT_ROLES name, if they are closed. One that wraps an article or main element
    stays, or most of the words of a page without either: its name tells of its layout or of a part of it.
    """
    found, at = [], 0
    for begin, end, is_tag in markup(html):
        if begin > at:
            found.append(("", html[at:begin], False))
        at = end
        if not is_tag or not (name := _NAME.match(html, begin)):
            continue
        tag, closes = name[1].lower(), html[begin + 1] == "/"
        roles = () if closes else [w for r in _ROLE.findall(html, begin, end) for w in re.split(r"[^a-z]+", r.lower())]
        out = not closes and tag not in ("body", "html", *MAIN) and (tag in LEFT_OUT or not LEFT_OUT_ROLES.isdisjoint(roles))
        found.append(("/" * closes + tag, "", out))
    if at < len(html):
        found.append(("", html[at:], False))
    # From the end, each opening tag meets the closing tag of its own element.
    closing: dict[str, list[int]] = {}
    ends = {}
    for k in range(len(found) - 1, -1, -1):
        tag = found[k][0]
        if tag[:1] == "/":
            closing.setdefault(tag[1:], []).append(k)
        elif tag and closing.get(tag):
            ends[k] = closing[tag].pop()
    words = list(accumulate((len(text.split()) for _, text, _ in found), initial=0))
    mains = list(accumulate((tag in MAIN for tag, _, _ in found), initial=0))
    kept, k = [], 0
    while k < len(found):
        tag, text, out = found[k]
        if out and k in ends and mains[ends[k]] == mains[k] and (mains[-1] or 2 * (words[ends[k]] - words[k]) <= words[-1]):
            kept += [(tag, ""), ("/" + tag, "")]
            k = ends[k]
        else:
            kept.append((tag, text))
        k += 1
    return kept


def learn_costs(pages: list[str]) -> dict[str, float]:
    """What each tag adds to the score, from pages with one element that holds the main text."""
    inside, outside = Counter(), Counter()
    for page in pages:
        parts = pieces(page)
        tags = [t for t, _ in parts]
        main = next((m for m in MAIN if tags.count(m) == tags.count("/" + m) == 1), None)
        if main:
            begin, end = tags.index(main), tags.index("/" + main)
            inside.update(t for t in tags[begin + 1:end] if t)
            outside.update(t for t in tags[:begin + 1] + tags[end:] if t)
    return {t: -WORDS_PER_LOG_ODDS * max(0.0, math.log((outside[t] + 1) / (inside[t] + 1))) for t in inside | outside}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """The contiguous stretch with the highest sum, empty if none is above zero; the first of equals."""
    best, total, begin, found = 0.0, 0.0, 0, (0, 0)
    for k, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, k
        total += score
        if total > best:
            best, found = total, (begin, k + 1)
    return found


def marked_main(parts: list[tuple[str, str]]) -> tuple[int, int] | None:
    """The article, or else the main element, that holds at least half of the page's words."""
    words = list(accumulate((len(text.split()) for _, text in parts), initial=0))
    for name in MAIN:
        opened, found = [], []
        for k, (tag, _) in enumerate(parts):
            if tag == name:
                opened.append(k)
            elif tag == "/" + name and opened:
                found.append((words[k] - words[begin := opened.pop()], -begin, k))
        if found and 2 * (best := max(found))[0] >= words[-1] > 0:
            return -best[1], best[2]
    return None


def main_text(html: str, costs: dict[str, float]) -> str:
    """The text of the best stretch: references decoded, a line for every block, single spaces within."""
    parts = [(tag, unescape(text)) for tag, text in pieces(html)]
    begin, end = marked_main(parts) or best_stretch([costs.get(tag, UNSEEN) if tag else float(len(text.split())) for tag, text in parts])
    blocks, line = [], []
    for tag, text in parts[begin:end]:
        name = tag.lstrip("/")
        if name in BLOCKS:
            blocks.append("".join(line))
            line = []
        else:
            line.append(text if not tag else " " * (name in GAPS))
    return "\n".join(x for b in [*blocks, "".join(line)] if (x := " ".join(b.split())))


def learned_costs(pages: DataFrame, html_col: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Tag costs from about `most` of the pages that mark their main text, picked by a hash of the page."""
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)\\b"))
    count = marked.count()
    picked = marked.where(F.pmod(F.xxhash64(html_col), F.lit(1_000_003)) < min(1.0, most / max(1, count)) * 1_000_003)
    return learn_costs([r[0] for r in picked.select(html_col).limit(2 * most).collect()])


def extract_text(pages: DataFrame, costs: dict[str, float], html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The `keep` columns of pages with text, the main text, which is empty for null pages and pages without words."""
    rows = pages.select(*keep, F.col(html_col).alias("__html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__html"):
            texts = [main_text(h or "", costs) for h in batch.column("__html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])

    return rows.mapInArrow(run, rows.drop("__html").schema.add("text", "string"))


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = table(spark, data_dir, "pages")
    return extract_text(pages, learned_costs(pages)).withColumn("n_chars", F.length("text").cast("long"))
