"""The main text of web pages by composite text density.

For every element of a page's tree, the density is its characters per tag,
lowered by the share of characters and tags that belong to links.  The element
whose text and children have the largest sum of densities is the core of the
page; if one part of it holds most of its text, that part is.  The tree is
searched from the body down to the core, and what lies beside that path is left
out, except headings and paragraphs, and further sections where the text is spread
over several.  Sections need a heading or the smallest density found on the path;
lists of links stay out.  A single section much smaller than the core can't be told
from a notice and is left out too.  The tag ``article`` only settles a near tie:
where an article around the core holds almost all text that the page has left,
nothing beside it is taken.

Menus, notices, forms and the like are left out by their tags, roles and class
names before anything is measured.  A name or role, or a form, says nothing
where it is on a heading or on most of the page's text.  An
advert stays out even then if a heading with text stands elsewhere.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCK = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
             "tbody td tfoot th thead tr ul".split())
_LEFT_OUT = set("aside button dialog footer head iframe menu nav noscript object option script select "
                "style svg template textarea title".split())
_LEFT_OUT_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
_LEFT_OUT_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_ADVERTS = set("ad ads advert advertisement adverts promo promotion sponsor sponsored".split())
# Sections with these names are often longer than the main text.
_LONG_NAMES = set("comment comments consent cookie cookies disqus replies reply respond".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_PARTS = set("center div form main section".split())
_FRAMES = _PARTS | set("article body html table tbody td th tr".split())
_TEXTS = _BLOCK - _FRAMES
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ROOTS = set("article body div section table ul ol dl main blockquote".split())

# Share of the page's text from which an article is taken as a whole.
NEAR_TIE = 0.9


class _Page(HTMLParser):
    """A page's elements, parents before children, and its text with the element of each piece."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.out = ["html"], [0], [False]
        self.open = [0]
        self.n_open = Counter[str]()
        self.pieces: list[tuple[int, str | None]] = []
        self.names: dict[int, set[str]] = {}
        self.feed(html)
        self.close()
        self._leave_out_by_name()

    def _is_left_out(self, tag: str) -> bool:
        return tag in _LEFT_OUT or tag == "header" and not (self.n_open["article"] or self.n_open["main"])

    def _telling_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """Names, roles and the tag ``form`` that mark an element as something beside the main text."""
        if tag in _HEADINGS or tag in ("html", "body", "article", "main"):
            return set()
        given = {k: (v or "").lower() for k, v in attrs}
        names = _LEFT_OUT_NAMES.intersection(re.split(r"[^a-z]+", f"{given.get('class', '')} {given.get('id', '')}"))
        return names | _LEFT_OUT_ROLES.intersection([given.get("role", "")]) | {"form"}.intersection([tag])

    def _leave_out_by_name(self) -> None:
        """Leave out elements by name, unless they, or all with that name together, hold most of the text.

        What lies beside the page's longest article, or else its ``main``, is left out however long it is.
        """
        if not self.names:
            return
        n = len(self.tags)
        size, titles, in_link, named = [0] * n, [0] * n, [False] * n, [False] * n
        for i in range(1, n):
            in_link[i] = self.tags[i] == "a" or in_link[self.parents[i]]
            named[i] = i in self.names or named[self.parents[i]]
            titles[i] = int(self.tags[i] == "h1")
        for i, text in self.pieces:
            if text and not in_link[i]:
                size[i] += len("".join(text.split()))
        unnamed = {self.tags[i] in _HEADINGS for i in range(n) if size[i] and not named[i]}
        titled_text = len(unnamed) == 2
        for i in range(n - 1, 0, -1):
            size[self.parents[i]] += size[i]
            titles[self.parents[i]] += titles[i]

        main = max((i for i in range(n) if self.tags[i] in ("article", "main") and size[i]),
                   key=lambda i: (self.tags[i] == "article", size[i], -i), default=0)
        near = [i == main for i in range(n)]
        for i in range(main + 1, n):
            near[i] = near[self.parents[i]]
        while main:
            main = self.parents[main]
            near[main] = True

        def is_most(chars: int, name: str, titled: int) -> bool:
            if name in _ADVERTS and titled_text and not titled:
                return False
            return chars > size[0] * (0.9 if name in _LONG_NAMES and not titled else 0.5)

        telling = {i: names for i, names in self.names.items()
                   if not near[i] or not all(is_most(size[i], name, titles[i]) for name in names)}
        held: dict[str, list[int]] = {}
        above: list[frozenset[str]] = [frozenset()] * n
        for i in range(1, n):
            above[i] = above[self.parents[i]]
            if i in telling:
                for name in telling[i] - above[i] if near[i] else ():
                    sums = held.setdefault(name, [0, 0])
                    sums[0] += size[i]
                    sums[1] += titles[i]
                above[i] |= telling[i]
        common = {name for name, (chars, titled) in held.items() if is_most(chars, name, titled)}
        for i in range(1, n):
            names = telling.get(i, set()) - (common if near[i] else set())
            self.out[i] = self.out[i] or self.out[self.parents[i]] or bool(names)

    def _leave(self, depth: int) -> None:
        self.n_open.subtract(self.tags[i] for i in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = _CLOSES.get(tag, {"p"} if tag in _BLOCK else set())
        for depth in range(len(self.open) - 1, 0, -1) if any(self.n_open[t] for t in ends) else ():
            inner = self.tags[self.open[depth]]
            if inner in ends:
                self._leave(depth)
                break
            if inner in _ROOTS:
                break
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.out.append(self.out[parent] or self._is_left_out(tag))
        if not self.out[-1] and (names := self._telling_names(tag, attrs)):
            self.names[len(self.tags) - 1] = names
        if tag in _BLOCK:
            self.pieces.append((parent, None))
        elif tag == "br":
            self.pieces.append((parent, " "))
        if tag not in _VOID:
            self.open.append(len(self.tags) - 1)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.n_open[tag] else ():
            if self.tags[self.open[depth]] == tag:
                self._leave(depth)
                break
        if tag in _BLOCK:
            self.pieces.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        if not self.out[self.open[-1]]:
            self.pieces.append((self.open[-1], data))


class _Measures:
    """Per element: characters, those in links, composite density, and the sum of densities of its text and children."""

    def __init__(self, page: _Page) -> None:
        n = len(page.tags)
        chars, linked, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = page.tags[i] == "a" or in_link[page.parents[i]]
        for i, text in page.pieces:
            if text and not page.out[i]:
                size = len("".join(text.split()))
                chars[i] += size
                linked[i] += size * in_link[i]
        own = [c - lc for c, lc in zip(chars, linked)]
        blocks, headings = [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            if not page.out[i]:
                up = page.parents[i]
                chars[up] += chars[i]
                linked[up] += linked[i]
                tags[up] += tags[i] + 1
                links[up] += links[i] + in_link[i]
                blocks[up] += blocks[i] + (chars[i] > 0 and page.tags[i] in _TEXTS)
                headings[up] += headings[i] + (chars[i] > 0 and page.tags[i] in _HEADINGS)
        share = linked[0] / max(chars[0], 1)

        def composite(c: int, lc: int, t: int, lt: int) -> float:
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            return c / t * max(math.log(c / max(lc, 1) * t / max(lt, 1)), 0.0) / base

        density, total = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            if chars[i] and not page.out[i]:
                density[i] = composite(chars[i], linked[i], max(tags[i], 1), links[i])
                if own[i]:
                    total[i] += composite(own[i], 0, 1, 0)
            if i:
                total[page.parents[i]] += density[i]
        self.chars, self.linked, self.blocks, self.headings = chars, linked, blocks, headings
        self.density, self.total = density, total

    def plain(self, i: int) -> int:
        return self.chars[i] - self.linked[i]

    def is_links(self, i: int) -> bool:
        return 2 * self.linked[i] > self.chars[i]


def _main_elements(page: _Page) -> list[bool]:
    """Whether each element belongs to the main text."""
    n = len(page.tags)
    m = _Measures(page)
    children: list[list[int]] = [[] for _ in range(n)]
    for i in range(1, n):
        if not page.out[i]:
            children[page.parents[i]].append(i)
    core = max((i for i in range(n) if page.tags[i] in _FRAMES), key=lambda i: (m.total[i], -i))
    while part := next((c for c in children[core] if page.tags[c] in _PARTS | {"article", "body"}
                        and 2 * m.plain(c) > m.plain(core)), 0):
        core = part
    path = [core]
    while path[-1]:
        path.append(page.parents[path[-1]])
    inside = [False] * n
    article = next((i for i in path if page.tags[i] == "article" and m.plain(i) >= NEAR_TIE * m.plain(0)), None)
    if article is not None:
        inside[article] = True
    else:
        least = min((m.density[i] for i in path if page.tags[i] != "html"), default=0.0)

        def beside(up: int, below: int | None) -> list[int]:
            texts = [c for c in children[up] if c != below and not m.is_links(c)]
            frames = [c for c in texts if page.tags[c] in _FRAMES]
            if below is None and 2 * sum(map(m.plain, frames)) > m.plain(up):
                return texts
            spread = any(m.blocks[c] > 1 and m.density[c] >= least and 4 * m.total[c] >= m.total[core] for c in frames)
            return [c for c in texts if page.tags[c] not in _FRAMES or spread and (
                m.headings[c] or m.blocks[c] and m.density[c] >= least)]

        for below, up in zip(path, path[1:]):
            for c in beside(up, below):
                inside[c] = True
        for c in beside(core, None) if page.tags[core] in ("html", "body") else children[core]:
            inside[c] = True
    for i in range(1, n):
        inside[i] = not page.out[i] and (inside[i] or inside[page.parents[i]])
    for i in path if article is None else ():
        inside[i] = True
    return inside


def main_text(html: str) -> str:
    """Blocks of the main text in page order, one per line; empty if there is none."""
    page = _Page(html)
    inside = _main_elements(page)
    blocks: list[list[str]] = [[]]
    for i, text in page.pieces:
        if text is None:
            blocks.append([])
        elif inside[i]:
            blocks[-1].append(text)
    lines = (" ".join("".join(b).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages``; a null page has an empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in b.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), texts], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
