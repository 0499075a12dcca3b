"""Main text of web pages by comparing each page with its neighbour on the same site.

Pages are ordered by host and URL path, and each is compared with the page before or after it whose path
has the longer common beginning. Lines of the two pages are aligned by their longest common subsequence. What they
share is the site's template and goes, with one exception: lines inside ``<article>`` or ``<main>`` stay, because
there a shared line means that the neighbour carries the same article. What the page itself marks as menu,
advert, comments or the like goes as well, shared or not.

Pages are handled in blocks, each with a few more pages on both sides, so a site of any size is spread over many tasks
and every page sees the same neighbours wherever the blocks are cut.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.sizing import broadcast_if_small
from wattline.llm.urls import url_host, url_path
from wattline.operators.ordering import number_rows

BLOCK_PAGES = 128
REACH = 4  # pages on each side that tell what the template is when the next page is a copy

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_ASIDE = set("head script style template noscript nav footer aside form button select textarea iframe object svg menu dialog".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
# A name such as "related-posts" tells more than "related-work"; these last parts make sure.
_PART_NAMES = set(
    "area articles banner bar box button buttons container content form icons items links list news posts section signup slot stories topics unit widget wrap wrapper".split()
)
_COMMENT_NAMES = {"comment", "comments", "disqus"}
# Elements around whole pages often have a name such as "menu-closed" or "sidebar-right".
_FRAME_TAGS = {"div", "section", "form"}
_FRAME_NAMES = {"menu", "nav", "navbar", "navigation", "sidebar", "header", "footer", "masthead"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog"}

# End tags that HTML lets authors omit. A start tag ends the nearest open element of the first set, unless one of
# the second set stands further in.
_CELLS = {"table", "td", "th", "caption"}
_IN_HEAD = set("base link meta title style script noscript template".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ENDS_P = _HEADINGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup hr li main menu nav ol p "
    "pre search section summary table ul".split()
)
_ENDS = {
    "li": ({"li"}, _CELLS | {"ul", "ol", "menu", "dir"}),
    "dd": ({"dd", "dt"}, _CELLS | {"dl"}),
    "dt": ({"dd", "dt"}, _CELLS | {"dl"}),
    "a": ({"a"}, _CELLS),
    "button": ({"button"}, _CELLS),
    "body": ({"head"}, set()),
}
# Parts of a table end everything back to the part that holds them.
_GROUPS = {"thead", "tbody", "tfoot"}
_HOLDERS = dict.fromkeys(_GROUPS, {"table"}) | {"tr": _GROUPS | {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# A line's first character says where it stands.
ARTICLE, ASIDE, OPEN = "a", "x", "o"


@dataclass
class _Region:
    """An open element that is left out or an article: its place among the open elements and the text in it so far."""

    place: int
    may_hold_article: bool = False
    may_hold_page: bool = False
    length: int = 0


class _Lines(HTMLParser):
    """Collects the text of each block as one line, with the regions in which it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool, list[_Region]]] = []  # text, in an article, regions that are left out
        self.parts: list[str] = []
        self.open: list[str] = []  # elements without an end so far; inline ones only inside what is left out
        self.counts: Counter[str] = Counter()
        self.asides: list[_Region] = []
        self.articles: list[_Region] = []
        self.frames: dict[int, list[_Region]] = {}  # regions around each article
        self.all_articles: list[_Region] = []

    def finish_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.found.append((text, bool(self.articles), self.asides.copy()))
            for region in self.asides + self.articles:
                region.length += len(text)
        self.parts = []

    def lines(self) -> list[str]:
        """All lines, each after the mark that says where it stands.

        What only has the name of a menu or the like is not left out if it holds the page's longest article or, on a page
        without articles, most of the text.
        """
        kept = set()
        if self.all_articles:
            kept = {id(r) for r in self.frames[id(max(self.all_articles, key=lambda r: r.length))] if r.may_hold_article}
        else:
            total = sum(len(text) for text, _, asides in self.found if all(r.may_hold_page for r in asides))
            kept = {id(r) for _, _, asides in self.found for r in asides if r.may_hold_page and 2 * r.length > total}
        return [
            (ASIDE if any(id(r) not in kept for r in asides) else ARTICLE if article else OPEN) + text for text, article, asides in self.found
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in _INLINE:
            self.finish_line()
        self._end_implied(tag)
        if tag in _VOID:
            return
        if tag in ("article", "main"):
            article = _Region(len(self.open))
            self.articles.append(article)
            self.all_articles.append(article)
            self.frames[id(article)] = self.asides.copy()
        elif (aside := self._as_aside(tag, dict(attrs))) is not None:
            self.finish_line()
            self.asides.append(aside)
        if tag not in _INLINE or self.asides:
            self.open.append(tag)
            self.counts[tag] += 1

    def _end_implied(self, tag: str) -> None:
        """End the open elements that cannot go on when ``tag`` starts."""
        if self.open and self.open[-1] == "head" and tag not in _IN_HEAD:
            self._end_from(len(self.open) - 1)
        if tag in _ENDS_P:
            self._end_nearest({"p"}, _CELLS | {"button", "object", "template"})
        if tag in _ENDS:
            self._end_nearest(*_ENDS[tag])
        if tag in _HEADINGS and self.open and self.open[-1] in _HEADINGS:
            self._end_from(len(self.open) - 1)
        if tag in _HOLDERS and self.counts["table"]:
            self._end_from(next(i for i in range(len(self.open), 0, -1) if self.open[i - 1] in _HOLDERS[tag]))

    def _end_nearest(self, tags: set[str], fence: set[str]) -> None:
        if any(self.counts[tag] for tag in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i] in tags:
                    return self._end_from(i)
                if self.open[i] in fence:
                    return None

    def _end_from(self, place: int) -> None:
        """End the element at ``place`` and all inside it."""
        if self.asides and self.asides[-1].place >= place:
            self.finish_line()
        for regions in (self.asides, self.articles):
            while regions and regions[-1].place >= place:
                regions.pop()
        self.counts.subtract(self.open[place:])
        del self.open[place:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def _as_aside(self, tag: str, attrs: dict[str, str | None]) -> _Region | None:
        """The region that an element opens if it is left out."""
        if tag in ("html", "body"):
            return None
        if (tag in _ASIDE and tag != "form") or (tag == "header" and not self.articles) or (attrs.get("role") or "").lower() in _ASIDE_ROLES - {"form"}:
            return _Region(len(self.open))
        names = {"form"} if tag == "form" or (attrs.get("role") or "").lower() == "form" else set()
        if tag not in _HEADINGS:
            for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().replace("_", "-").split():
                first, *more = name.split("-")
                if name in _ASIDE_NAMES or (first in _ASIDE_NAMES and ((first != "related" and not self.articles) or not _PART_NAMES.isdisjoint(more))):
                    names.add(first)
        if not names:
            return None
        frame = tag in _FRAME_TAGS and _COMMENT_NAMES.isdisjoint(names)
        return _Region(len(self.open), frame, frame and names <= _FRAME_NAMES | {"form"})

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.finish_line()
        if tag not in _INLINE:
            self._end_nearest({tag}, {"table"} if tag in _HOLDERS or tag in _CELLS else _CELLS)
        elif self.counts[tag]:
            # Blocks that began inside an inline element go on after its end.
            place = len(self.open) - 1 - self.open[::-1].index(tag)
            if any(r.place == place for r in self.asides):
                self.finish_line()
                self.asides = [r for r in self.asides if r.place != place]
            for region in self.asides + self.articles:
                region.place -= region.place > place
            del self.open[place]
            self.counts[tag] -= 1

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and data.strip():
            self._end_from(len(self.open) - 1)
        self.parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` whatever it says."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def page_lines(html: str | None) -> list[str]:
    """Lines of visible text in page order, white space joined; the first character marks where each stands."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.finish_line()
    return parser.lines()


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists.

    Works on whole rows of the alignment table at once, each held in the bits of one integer.
    """
    both = set(a) & set(b)
    at = [i for i, line in enumerate(a) if line in both]
    b = [line for line in b if line in both]
    places: dict[str, int] = {}
    for bit, i in enumerate(at):
        places[a[i]] = places.get(a[i], 0) | 1 << bit
    full = (1 << len(at)) - 1
    rows = [full]
    for line in b:
        hit = rows[-1] & places[line]
        rows.append((rows[-1] + hit | rows[-1] - hit) & full)
    found, i, j = set(), len(at) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(at[i])
            i, j = i - 1, j - 1
    return found


def main_text(lines: list[str], neighbour: list[str], count_lines: Callable[[], Counter[str]]) -> str:
    """The page's own lines, one per row of text.

    If the neighbour shares over 90 percent of the article, or of all text outside marked regions on a page without
    one, it may be a copy. Its lines alone do not tell the template then, so ``count_lines`` decides, which says in how many different
    pages around this one each line stands: the template is what about as many pages have as the page's most common line, and
    three at least. Where that would leave nothing, the shared lines stay.
    """
    shared = common_lines(lines, neighbour)
    free = [i for i, line in enumerate(lines) if line[0] != ASIDE]
    judged = [i for i in free if lines[i][0] == ARTICLE] or free
    if 10 * sum(len(lines[i]) for i in judged if i in shared) > 9 * sum(len(lines[i]) for i in judged):
        site = count_lines()
        least = max(3, 0.9 * max(site[lines[i]] for i in free))
        shared = {i for i in shared if site[lines[i]] >= least}
        if shared.issuperset(free):
            shared = set()
    return "\n".join(lines[i][1:] for i in free if lines[i][0] == ARTICLE or i not in shared)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = None
    for batch in batches:
        place = batch.schema.get_field_index("html")
        lines = pa.array(["\n".join(page_lines(h)) for h in batch.column(place).to_pylist()], batch.schema.field(place).type)
        yield batch.set_column(place, "lines", lines)


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    rows = block.sort_values("position").to_dict("records")
    places, out = [r["position"] for r in rows], []
    for i, row in enumerate(rows):
        if row["block"] != row["home"]:
            continue
        near = [r for r in rows[max(0, i - 1) : i] + rows[i + 1 : i + 2] if r["host"] == row["host"]]
        best = max(near, key=lambda r: len(commonprefix([r["path"], row["path"]])), default=None)

        def count_lines(place: int = row["position"], host: str = row["host"]) -> Counter[str]:
            around = rows[bisect_left(places, place - REACH) : bisect_right(places, place + REACH)]
            return Counter(line for lines in {r["lines"] for r in around if r["host"] == host and r["lines"]} for line in set(lines.split("\n")))

        lines = row["lines"].split("\n") if row["lines"] else []
        out.append((row["page_id"], row["url"], main_text(lines, best["lines"].split("\n") if best and best["lines"] else [], count_lines)))
    return pd.DataFrame(out, columns=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html); the text is empty if there is none.

    A null page is empty; pages with null or odd URLs are neighbours of each other, and so are rows with the same id.
    """
    host, path = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    located = pages.select("page_id", host, path).dropDuplicates(["page_id"])
    placed = number_rows(located, ["host", "path", "page_id"]).select(F.col("page_id").alias("id"), "position")
    numbered = pages.select("page_id", "url", "html").join(broadcast_if_small(placed), F.col("page_id").eqNullSafe(F.col("id"))).drop("id")
    kinds = {f.name: f.dataType.simpleString() for f in numbered.schema}
    schema = ", ".join(f"{'lines' if c == 'html' else c} {kinds[c]}" for c in numbered.columns)

    def block_of(shift: int) -> Column:
        return F.floor(F.greatest(F.col("position") - 1 + shift, F.lit(0)) / block_pages)

    spread = (
        numbered.mapInArrow(_parse, schema)
        .select("*", host, path, block_of(0).alias("home"))
        .withColumn("block", F.explode(F.sequence(block_of(-REACH), block_of(REACH))))
    )
    return spread.groupBy("block").applyInPandas(_compare, f"page_id {kinds['page_id']}, url string, text string")
