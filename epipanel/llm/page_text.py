"""The main text of web pages, by wrappers learnt from pages of the same host.

Pages of a host come from one template. Aligning the element trees of a few of them by simple tree
matching shows what they have in common. Texts that all of them repeat in the same place are template. So
are elements that hold no article, such as a box of adverts, whose texts differ from page to page: what such
an element is, the aligned pages settle together. Everything else is content.

A host's wrapper is the list of these texts and elements with their places. It is learnt from a bounded
number of pages and then applied to all. Places that those few pages did not show are judged page by page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.common import free_name, map_batches, read_corpus_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
ASIDE = set(
    "script style noscript template head nav footer aside button select option textarea label dialog "
    "svg math canvas iframe object audio video map menu".split()
)
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())
#: Words in a class or id that hint at something other than the article, as a form does. They also stand on
#: elements around the article, such as "has-sidebar", so what the element holds decides.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices notification popup modal "
    "newsletter subscribe subscription signup login share sharing social related recommended comment comments "
    "disqus replies respond pagination pager widget toolbar masthead".split()
)
#: Elements that are no asides whatever their class or id says.
NEVER_ASIDE = set("html body article main h1 h2 h3 h4 h5 h6".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that begin a text block of their own. The others are part of the text around them.
BLOCKS = set(
    "html body main article section header hgroup div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead "
    "tbody tfoot tr td th blockquote pre figure figcaption address details summary fieldset center hr".split()
)
#: Elements whose end tag may be left out: each ends at the next of these.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option"},
    "p": BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"},
}
#: An omitted end tag is not looked for beyond these.
SCOPES = set("html body table ul ol dl article section div main td th".split())


@dataclass
class Element:
    """An element with its texts and elements in page order. ``key`` is what it is aligned by, ``place`` a
    checksum of its key and those around it. One that ``may_be_aside`` is judged when the page is complete."""

    tag: str
    key: str
    place: int = 0
    is_aside: bool = False
    may_be_aside: bool = False
    is_article: bool = False
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, closing what the page left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", "")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if tag in ENDED_BY.get(self.open[i].tag, ()):
                del self.open[i:]
                break
            if self.open[i].tag in SCOPES:
                break
        given = {name: value or "" for name, value in attrs}
        words = re.split(r"[\W_]+", f"{given.get('class', '')} {given.get('id', '')}".lower())
        is_aside = (
            tag in ASIDE
            or (tag == "header" and not any(e.tag in ("article", "main") for e in self.open))
            or given.get("role", "").lower() in ASIDE_ROLES
            or "hidden" in given
            or given.get("aria-hidden") == "true"
        )
        may_be_aside = tag not in NEVER_ASIDE and (
            tag == "form" or given.get("role", "").lower() == "form" or not ASIDE_WORDS.isdisjoint(words)
        )
        # Comments of readers are often article elements too.
        is_article = tag in ("article", "main") and "comment" not in words
        key = f"{tag}.{given.get('class', '').strip().lower()}"
        place = crc32(f"/{key}".encode(), self.open[-1].place)
        element = Element(tag, key, place, is_aside, may_be_aside and not is_aside, is_article)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that never ends takes the rest of the page, as in browsers."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        """Sections such as ``<![if]>`` are comments up to the next ``>``, as in browsers."""
        if self.rawdata.startswith("<![", i):
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)
        return super().parse_html_declaration(i)


#: What a wrapper knows of a place: a text that is template there, or without one, whether the element there
#: is an aside.
Known = tuple[int, str | None, bool]


def page_tree(html: str | None, wrapper: Iterable[Known] = ()) -> Element:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    judge_asides(builder.root, {place: is_aside for place, text, is_aside in wrapper if text is None})
    return builder.root


def judge_asides(page: Element, known: dict[int, bool]) -> None:
    """Decides which elements that may be asides are. Those around an article are not. Beside an article,
    as a list of comments is, all others are. Elsewhere asides never hold most of the text: neither one
    of them, nor all together, as where a site builder calls each paragraph a widget. What is ``known`` of an
    element's place from other pages counts more, unless it stands around an article."""
    judged: list[tuple[Element, int, int, int, int]] = []
    written = articles = around = within = 0
    waiting: list[Element | str | tuple[Element, int, int]] = [page]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            written += len(node.strip())
        elif isinstance(node, tuple):
            element, written_before, articles_before = node
            around -= element.is_article
            within -= element.is_article and element.tag == "article"
            if element.may_be_aside:
                judged.append((element, written - written_before, articles - articles_before, around, within))
        elif not node.is_aside:
            waiting.append((node, written, articles))
            waiting.extend(reversed(node.children))
            articles += node.is_article
            around += node.is_article
            within += node.is_article and node.tag == "article"
    unsure = []
    for element, inside, held, outer, in_article in judged:
        is_beside = not in_article and articles > held + outer
        settled = known.get(element.place)
        element.is_aside = not held and (is_beside or 2 * inside <= written if settled is None else settled)
        if element.is_aside and not is_beside and settled is None:
            unsure.append(element)
    if unsure:
        left = text_length(page)
        for element in unsure:
            element.is_aside = False
        if text_length(page) <= 2 * left:
            for element in unsure:
                element.is_aside = True


def text_blocks(element: Element, linked: bool = True) -> list[tuple[int, str]]:
    """The texts under an element: one for each block, after the block's own place, white space made single.
    Asides are left out, and links too unless ``linked``."""
    blocks, parts, places = [], [], [element.place]

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((places[-1], text))

    waiting: list[Element | str | None] = [element]
    while waiting:
        node = waiting.pop()
        if node is None:
            end_block()
            places.pop()
        elif isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append(" ")
        elif not node.is_aside and (linked or node.tag != "a"):
            if node.tag in BLOCKS:
                end_block()
                places.append(node.place)
                waiting.append(None)
            waiting.extend(reversed(node.children))
    end_block()
    return blocks


def text_length(element: Element) -> int:
    return sum(len(text) for _, text in text_blocks(element))


#: Elements nested deeper than this are aligned as one, with all their texts.
DEEPEST = 100


@dataclass
class Region:
    """Part of a template: neighbouring elements with the same key, taken as one. ``texts`` has the blocks
    that each aligned page has there itself, outside the regions below."""

    element: Element
    texts: list[tuple[tuple[int, str], ...]]
    below: list[Region]


def page_region(elements: list[Element], depth: int = 0) -> Region:
    """The region of neighbouring elements with the same key."""
    place = elements[0].place
    runs: list[list[Element]] = []
    own: list[tuple[int, str]] = []
    for element in elements:
        inline: list[Element | str] = []
        for child in element.children:
            if isinstance(child, str) or child.tag not in BLOCKS:
                inline.append(child)
            elif not child.is_aside:
                own += text_blocks(Element("", "", place, children=inline))
                inline = []
                if depth == DEEPEST:
                    own += text_blocks(Element("", "", place, children=[child]))
                elif runs and runs[-1][0].key == child.key:
                    runs[-1].append(child)
                else:
                    runs.append([child])
        own += text_blocks(Element("", "", place, children=inline))
    return Region(elements[0], [tuple(own)], [page_region(run, depth + 1) for run in runs])


def match_trees(a: Region, b: Region) -> tuple[int, list[tuple[Region, Region]]]:
    """Simple tree matching: the largest number of pairs of equal key that keep parents and order, and
    these pairs."""
    if a.element.key != b.element.key:
        return 0, []
    best: list[tuple[int, list]] = [(0, [])] * (len(b.below) + 1)
    for left in a.below:
        row = [(0, [])]
        for j, right in enumerate(b.below):
            size, pairs = match_trees(left, right)
            choices = [best[j + 1], row[j]]
            if size:
                choices.append((best[j][0] + size, best[j][1] + pairs))
            row.append(max(choices, key=lambda c: c[0]))
        best = row
    return best[-1][0] + 1, [(a, b), *best[-1][1]]


def different_pages(trees: list[Element]) -> list[Element]:
    """``trees`` without copies: pages that share half or more of their text, links aside, with one before."""
    kept: list[Element] = []
    seen: list[set[tuple[int, str]]] = []
    for tree in trees:
        blocks = text_blocks(tree, linked=False)
        written = sum(len(text) for _, text in blocks)
        if all(2 * sum(len(b[1]) for b in blocks if b in other) < max(written, 1) for other in seen):
            kept.append(tree)
            seen.append(set(blocks))
    return kept


def learn_wrapper(pages: list[str]) -> list[Known]:
    """The wrapper of a host's pages.

    An element that may be an aside is one if it is on most of the pages that have it. A text is template if
    all different pages have it in the same place, outside their articles. A heading is template only if what
    it stands over is, too: "Ingredients" heads a text of its own in every recipe.
    """
    trees = [page_tree(html) for html in dict.fromkeys(pages)]
    votes: dict[int, int] = {}
    waiting: list[Element | str] = [*trees]
    while waiting:
        node = waiting.pop()
        if isinstance(node, Element):
            if node.may_be_aside:
                votes[node.place] = votes.get(node.place, 0) + (1 if node.is_aside else -1)
            waiting += node.children
    asides: list[Known] = [(place, None, balance > 0) for place, balance in votes.items() if balance]
    different = different_pages([page_tree(html, asides) for html in dict.fromkeys(pages)])
    if len(different) < 2:
        return asides
    template, *others = [page_region([tree]) for tree in different]
    for other in others:
        for ours, theirs in match_trees(template, other)[1]:
            ours.texts += theirs.texts

    def repeated(region: Region) -> tuple[bool, list[Known]]:
        """Whether all pages have the same texts in a region, and which of them are template."""
        inner = [repeated(r) for r in region.below]
        same = len(region.texts) == len(different) and len(set(region.texts)) == 1
        constant = same and all(is_constant for is_constant, _ in inner)
        if region.element.is_article:
            return constant, []
        headings = [r.element.tag in HEADINGS for r in region.below]
        found = [k for (_, below), heading in zip(inner, headings) if constant or not heading for k in below]
        return constant, [*((place, text, True) for place, text in (region.texts[0] if same else ())), *found]

    return [*asides, *repeated(template)[1]]


def main_text(html: str | None, wrapper: Iterable[Known] = ()) -> str:
    """The blocks of a page outside its asides, without those that the host's wrapper has as template, joined
    by blank lines."""
    known = list(wrapper)
    template = {(place, text) for place, text, _ in known if text is not None}
    return "\n\n".join(block[1] for block in text_blocks(page_tree(html, known)) if block not in template)


#: Parts into which the pages of each host are dealt, since one host may have a large share of all pages.
HOST_PARTS = 64


def extract_pages(pages: DataFrame, sample: int = 8) -> DataFrame:
    """Adds the main ``text`` to each page, a row with ``page_id``, ``url`` and ``html``.

    Wrappers are learnt from at most ``sample`` pages of each host, drawn by a hash of the id, and every
    page is read whole. A page without a valid URL has no host and is read without a wrapper; a
    missing page gives an empty text. Repeated rows give the same text each. A column of ``pages`` named
    ``text`` is replaced.
    """
    held = pages.drop(*[c for c in pages.columns if c.lower() == "text"])
    host = free_name(held, "_host")
    hosted = held.withColumn(host, F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id"))
    drawn = (
        hosted.where(F.col(host).isNotNull() & F.col("html").isNotNull())
        .select(F.col(host).alias("host"), "page_id", "html")
        .withColumn("place", place)
        .where(F.col("place") <= sample)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("place", "html"))).alias("pages"))
        .select("host", F.col("pages.html").alias("pages"))
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learnt = [learn_wrapper(html.as_py()) for html in batch.column("pages")]
            known = [[dict(zip(("place", "text", "aside"), k)) for k in template] for template in learnt]
            kind = pa.struct({"place": pa.int64(), "text": pa.string(), "aside": pa.bool_()})
            yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "template": pa.array(known, pa.list_(kind))})

    wrappers = map_batches(drawn, learn, "host string, template array<struct<place: bigint, text: string, aside: boolean>>")
    wrapper = free_name(held, "_wrapper")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    known = wrappers.withColumn("part", parts).select(
        F.struct("host", "part").alias(f"{wrapper}_of"), F.col("template").alias(wrapper)
    )
    part = F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int")
    of_page = F.struct(F.col(host).alias("host"), part.alias("part"))
    joined = hosted.join(known, of_page == F.col(f"{wrapper}_of"), "left").select(*held.columns, wrapper)

    columns = held.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = ([(k["place"], k["text"], k["aside"]) for k in template.as_py() or ()] for template in batch.column(wrapper))
            texts = pa.array([main_text(html.as_py(), t) for html, t in zip(batch.column("html"), known)], pa.string())
            yield pa.record_batch([*batch.select(columns).columns, texts], [*columns, "text"])

    schema = joined.drop(wrapper).withColumn("text", F.lit("")).schema
    return map_batches(joined, extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
