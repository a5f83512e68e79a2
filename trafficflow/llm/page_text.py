"""Extracts the main text of web pages.

Markup tells much of what is not the article: elements for navigation, forms or
scripts, and names such as "sidebar" or "cookie-notice". What it leaves open is
decided by comparing pages of a site. Each page is paired with those whose URL paths
lie next to its own, and their lines are aligned by longest common subsequence. Lines
that these pages share belong to the template and are deleted.
"""

from __future__ import annotations

import html as markup
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import staged, table
from trafficflow.operators.ranking import dense_steps

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out.
OPEN_END = frozenset("body dd dt head html li p rp rt tbody td tfoot th thead tr".split())
FURNITURE_TAGS = frozenset("aside audio button canvas dialog footer header menu nav noscript object select svg video".split())
#: Words in the class, id or role of elements beside the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination popup promo promotion related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar "
    "widget widgets".split())
#: Words that turn the rest of a name into a remark on the page, as in "has-sidebar".
REMARKS = frozenset("has no not with without".split())
ARTICLE_NAMES = frozenset("article articlebody article-body article-content entry-content post-body post-content story-body".split())
FURNITURE, SECTION, ARTICLE, MAIN = range(1, 5)


def _kind(tag: str, attributes: str) -> int:
    """What an element's tag and names say: FURNITURE, SECTION (so unless it holds the page's heading), ARTICLE, MAIN or 0."""
    named = {k.lower(): v.strip("\"'").lower() for k, v in NAMED.findall(attributes)} if "=" in attributes else {}
    if tag in FURNITURE_TAGS:
        return FURNITURE
    if tag not in ("html", "body"):
        for name in " ".join(v for k, v in named.items() if k != "itemprop").split():
            words = set(re.split(r"[-_]+", name))
            if words & FURNITURE_NAMES and not words & REMARKS:
                return SECTION
    if tag == "form":
        return SECTION
    if tag == "article" or ARTICLE_NAMES & set(" ".join(named.values()).split()):
        return ARTICLE
    return MAIN if tag == "main" or named.get("role") == "main" else 0


def page_lines(html: str, kinds: dict[tuple[str, str], int]) -> tuple[list[str], bool]:
    """The lines of a page that its markup leaves open, and whether they come from an element for the article.

    A line is the text of a block without markup, its white space reduced to single
    spaces. An element hides its text only if its own end tag follows. ``kinds``
    remembers what elements mean.
    """
    lines, piece, at = [], [], 0
    stack, opened = [], Counter()  # tag, kind, its first line, whether it holds the heading
    ranges = {kind: [] for kind in (FURNITURE, ARTICLE, MAIN)}

    def end_line() -> None:
        if piece:
            if text := " ".join(markup.unescape("".join(piece)).split()):
                lines.append(text)
            piece.clear()

    def close(own: bool) -> None:
        tag, kind, first, vital = stack.pop()
        opened[tag] -= 1
        if kind in (ARTICLE, MAIN) or own and (kind == FURNITURE or kind == SECTION and not vital):
            ranges[FURNITURE if kind == SECTION else kind].append((first, len(lines)))

    for m in TAG.finditer(html):
        if m.start() > at:
            piece.append(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            if tag not in INLINE or opened[tag]:
                end_line()
            if opened[tag]:
                while stack[-1][0] != tag:
                    close(False)
                close(True)
            continue
        if (kind := kinds.get((tag, m[4]))) is None:
            kind = kinds[tag, m[4]] = _kind(tag, m[4])
        if tag == "header" and any(s[1] == ARTICLE for s in stack):
            kind = 0
        if tag not in INLINE or kind:
            end_line()
        if tag in ("h1", "main"):
            for element in reversed(stack):
                if element[3]:
                    break
                element[3] = True
        if tag not in VOID and (kind or tag not in INLINE and tag not in OPEN_END):
            stack.append([tag, kind, len(lines), False])
            opened[tag] += 1
    piece.append(html[at:])
    end_line()
    while stack:
        close(False)

    def inside(kind: int) -> list[int]:
        steps = [0] * (len(lines) + 1)
        for first, end in ranges[kind]:
            steps[first] += 1
            steps[end] -= 1
        return list(accumulate(steps))

    hidden = inside(FURNITURE)
    for kind in (ARTICLE, MAIN):
        if ranges[kind] and (found := [x for x, h, a in zip(lines, hidden, inside(kind)) if a and not h]):
            return found, True
    return [x for x, h in zip(lines, hidden) if not h], False


def shared_lines(page: list[int], other: list[int]) -> list[int]:
    """Positions in ``page`` of the longest common subsequence with ``other``; repeats of a line meet in their order."""
    seen, places = Counter(), {}
    for i, line in enumerate(other):
        places[line, seen[line]] = i
        seen[line] += 1
    seen.clear()
    ends, chain, before = [], [], {}  # by length of a subsequence: its least last place in other, and that line in page
    for i, line in enumerate(page):
        place = places.get((line, seen[line]))
        seen[line] += 1
        if place is not None:
            k = bisect_left(ends, place)
            ends[k:k + 1], chain[k:k + 1] = [place], [i]
            before[i] = chain[k - 1] if k else None
    out, i = [], chain[-1] if chain else None
    while i is not None:
        out.append(i)
        i = before[i]
    return out[::-1]


def template_lines(pages: pd.DataFrame, reach: int) -> Iterator[tuple[str, list[int]]]:
    """The key and template lines of each page that has some, from pages in the order of their paths.

    A page is compared with up to ``reach`` pages of its site on either side. Pages that
    share most of its text are copies and tell nothing. Most of the others have to share
    a line; inside an element for the article all of them, and at least four.
    """
    rows = list(pages.itertuples(index=False))
    for at, page in enumerate(rows):
        if not page.own or not page.site or not len(page.lines):
            continue
        lines, size = list(page.lines), sum(page.sizes)
        votes, voters = Counter(), 0
        for other in rows[max(0, at - reach):at] + rows[at + 1:at + 1 + reach]:
            if other.site == page.site:
                same = shared_lines(lines, list(other.lines))
                if sum(page.sizes[i] for i in same) <= size * (0.5 if page.marked else 0.9):
                    votes.update(same)
                    voters += 1
        if found := [lines[i] for i, n in votes.items() if n >= (max(4, voters) if page.marked else voters / 2 + 0.5)]:
            yield page.key, found


def find_templates(pages: DataFrame, reach: int = 4, block: int = 500) -> DataFrame:
    """``key`` and ``template``, the hashes of its template lines, of every page that shares some with its neighbours.

    ``pages`` has ``key``, ``url`` and ``html``. Sites of any size are split into blocks
    of neighbouring pages, which overlap by ``reach``.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = {}
        for batch in batches:
            found = [page_lines(h or "", kinds) for h in batch["html"]]
            yield pd.DataFrame({
                "key": batch["key"], "url": batch["url"], "marked": [m for _, m in found],
                "lines": [[xxhash.xxh64_intdigest(x) - 2**63 for x in lines] for lines, _ in found],
                "sizes": [[len(x) for x in lines] for lines, _ in found]})

    signed = pages.select("key", "url", "html").mapInPandas(
        sign, "key string, url string, marked boolean, lines array<long>, sizes array<int>")
    site = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    placed = dense_steps(signed.dropDuplicates(["key"]).withColumn("place", F.struct(
        F.coalesce(site, F.lit("")).alias("site"), F.coalesce(path, F.lit("")).alias("path"), "key")), "place")
    own = F.floor(F.col("step") / block)
    near = F.array_distinct(F.array(F.floor((F.col("step") - reach) / block), own, F.floor((F.col("step") + reach) / block)))
    blocks = placed.select("key", "step", "marked", "lines", "sizes", F.col("place.site").alias("site"),
                           own.alias("home"), F.explode(near).alias("block"))

    def compare(pages: pd.DataFrame) -> pd.DataFrame:
        pages = pages.sort_values("step").assign(own=pages["home"] == pages["block"])
        return pd.DataFrame(list(template_lines(pages, reach)), columns=["key", "template"])

    return blocks.groupBy("block").applyInPandas(compare, "key string, template array<long>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every row of ``pages``.

    Blocks are joined by one space in page order. Null and empty pages, and pages without
    an article, have an empty text. Pages without a URL are judged by their markup alone.
    Repeated rows and extra columns do no harm.
    """
    pages = pages.select("page_id", "url", "html", F.md5(F.to_json(F.struct("url", "html")).cast("binary")).alias("key"))
    templates = staged(find_templates(pages), "templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = {}
        for batch in batches:
            texts = []
            for html, template in zip(batch["html"], batch["template"]):
                lines, _ = page_lines(html or "", kinds)
                if template is not None:
                    drop = set(template)
                    lines = [x for x in lines if xxhash.xxh64_intdigest(x) - 2**63 not in drop]
                texts.append(" ".join(lines))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "key", "left").mapInPandas(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
