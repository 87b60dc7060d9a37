"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of elements. An element of the tree is a path of block
tags with their class names. Its importance is the entropy of what it holds over all pages of the host:
of its content (the text below it) and of its presentation (the tags below it). A menu, notice or slogan
that is the same on every page has little of either, and such branches are removed from each page.

Text that differs from page to page can still be a menu or an advert. So a branch has to be more important
to stay if its tag, role or class name speaks against it, or if it lies outside the article or main part
that the page marks. Neither removes a branch that holds the article or most of the text of the page;
both together remove it unless it holds nearly all. Comments and adverts can be longer than the article and
as varied, so they go whatever they hold, unless the page marks an article in them or has no other text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Set

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.shared import read_table, work_folder

LEAST_IMPORTANCE, LEAST_PAGES = 0.15, 10
# What a branch needs if its name or place speaks against it: both its text and its tags have to differ between pages.
DOUBTED_IMPORTANCE = 0.75
# The share of a page's text that keeps a branch if its name or its place speaks against it, and if both do.
MOST, NEARLY_ALL = 0.5, 0.8
# Elements that hold no text to read, with everything up to their end tag.
UNREAD = "script|style|title|textarea|noscript|template|iframe|svg|select|button|object"
ATTRIBUTES = r"""(?>(?:[^>"']+|"[^"]*"|'[^']*')*)"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}(?<=/)>|<({UNREAD})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|</?[a-z!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
SPACED = frozenset("br td th caption option".split())
NO_END = frozenset(["hr"])
# Elements that end when one of the same set begins, because their end tags are often left out.
SIBLINGS = {tag: names for names in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}) for tag in names}
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
MAIN = frozenset(["article", "main"])
NOISE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
NOISE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "respond search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Names of parts that readers or advertisers write.
FOREIGN_NAMES = frozenset("ad ads adsense advert advertisement advertising comment comments disqus respond sponsor sponsored".split())


class Page:
    """The text blocks of a page and, for each element of the tree, what the page has there.

    ``blocks`` has the text of each and the innermost element it lies in, or 0. ``parents`` maps each element
    to the one around it, outer ones first, so that one pass over it settles what holds for all that lies in
    an element, however deep. ``elements`` maps an element to hashes of its content and of the tags in it. ``named`` has the elements whose names
    speak against them, ``foreign`` those of comments and adverts, and ``mains`` the outermost articles
    and main parts.
    """

    def __init__(self, source: str):
        self.blocks: list[tuple[str, int]] = []
        self.parents: dict[int, int] = {}
        self.elements: dict[int, list[int]] = {}
        self.named: set[int] = set()
        self.foreign: set[int] = set()
        self.mains: set[int] = set()
        self._pieces: list[str] = []
        # For each open block: tag, element, whether it is in a main part.
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        at = 0
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self._pieces.append(source[at : token.start()])
            at = token.end()
            if tag := token[3]:
                self._tag(tag.lower(), bool(token[2]), token[4])
        self._pieces.append(source[at:])
        self._end_block()
        contents = self._sums(lambda text: zlib.crc32(text.encode("utf-8", "replace")))
        for element, found in self.elements.items():
            found[0] = contents[element]

    def _sums(self, value: Callable[[str], int]) -> Counter[int]:
        """For each element the sum over the blocks in it; 0 has that of the page."""
        sums: Counter[int] = Counter()
        for text, element in self.blocks:
            sums[element] += value(text)
        for element, parent in reversed(self.parents.items()):
            sums[parent] += sums[element]
        return sums

    def _within(self, elements: Set[int]) -> set[int]:
        """The given elements and all that lie in them."""
        found: set[int] = set()
        for element, parent in self.parents.items():
            if element in elements or parent in found:
                found.add(element)
        return found

    def _end_block(self) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            self._pieces = []
            if text := " ".join((html.unescape(text) if "&" in text else text).split()):
                self.blocks.append((text, self._open[-1][1]))

    def _close(self) -> str:
        """Ends the innermost open block and returns its tag."""
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag in SPACED:
            self._pieces.append(" ")
        if tag not in BLOCKS:
            return
        self._end_block()
        if ends:
            while self._open_tags[tag] and self._close() != tag:
                pass
            return
        if tag in ENDS_PARAGRAPH and self._open[-1][0] == "p" or self._open[-1][0] in SIBLINGS.get(tag, ()):
            self._close()
        _, parent, in_main = self._open[-1]
        names = " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)).lower() if attributes else ""
        words = set(re.split(r"[\s_-]+", names)) if names else set()
        element = zlib.crc32(f"{tag} {re.sub('[0-9]+', '', names)}".encode("utf-8", "replace"), parent)
        if tag in NOISE_TAGS and not (tag == "header" and in_main) or not words.isdisjoint(NOISE_NAMES) and tag not in ("html", "body"):
            self.named.add(element)
            if tag not in MAIN and not words.isdisjoint(FOREIGN_NAMES):
                self.foreign.add(element)
        if not in_main and (tag in MAIN or "main" in words and "role" in attributes.lower()):
            self.mains.add(element)
            in_main = True
        if parent in self.elements:
            self.elements[parent][1] = zlib.crc32(tag.encode(), self.elements[parent][1])
        self.elements.setdefault(element, [0, 0])
        self.parents.setdefault(element, parent)
        if tag not in NO_END:
            self._open_tags[tag] += 1
            self._open.append((tag, element, in_main))

    def _articles(self, sizes: Counter[int]) -> set[int]:
        """The main parts that hold the article.

        Those in a branch whose name speaks against it are teasers or comments, unless the largest of
        them has at least as much text as all that lies in no such branch.
        """
        clear, doubted, rest = set(), set(), 0
        named, foreign = self._within(self.named), self._within(self.foreign)
        mains: dict[int, int] = {}
        for element, parent in self.parents.items():
            if parent in mains or element in self.mains:
                mains[element] = mains.get(parent, element)
        for text, element in self.blocks:
            main = mains.get(element)
            end = element if main is None else main
            if end not in named:
                clear.add(main)
                rest += len(text)
            elif end not in foreign:
                doubted.add(main)
        clear.discard(None)
        doubted.discard(None)
        largest = max(doubted - clear, key=lambda element: sizes[element], default=None)
        return clear | {largest} if largest is not None and sizes[largest] >= rest else clear

    def main_text(self, unimportant: frozenset[int], important: frozenset[int] = frozenset(), repeated: frozenset[int] = frozenset()) -> str:
        """The blocks that stay, joined by newlines; if none would, unimportant elements stay too.

        ``repeated`` elements are unimportant as far as a few pages can tell: they go unless they hold
        the article or most of the text, since a small site may hold the same article twice.
        """
        sizes = self._sums(len)
        total = sizes[0]
        articles = self._articles(sizes)
        around: set[int] = set()
        for element in articles:
            while element and element not in around:
                around.add(element)
                element = self.parents[element]
        branches: dict[int, int] = {}
        for element, parent in self.parents.items():
            if element not in around:
                branches[element] = branches.get(parent, element)
        spared = important | around
        most = spared | {element for element, size in sizes.items() if size > MOST * total}
        nearly_all = spared | {element for element, size in sizes.items() if size > NEARLY_ALL * total}
        in_articles = self._within(articles)
        doubted, doubted_outside = self._within(self.named - most), self._within(self.named - nearly_all)

        def stays(text: str, element: int) -> bool:
            outside = bool(articles) and element not in in_articles
            if element in (doubted_outside if outside else doubted):
                return False
            return not outside or branches.get(element) in most or len(text) > MOST * total

        unimportant = self._within(unimportant | (repeated - most))
        foreign = self._within(self.foreign - around)
        wanted = [(text, element) for text, element in self.blocks if stays(text, element)]
        wanted = [(text, element) for text, element in wanted if element not in foreign] or wanted
        kept = [text for text, element in wanted if element not in unimportant]
        return "\n".join(kept or [text for text, _ in wanted])


def _weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (host, element, content & 0x7FFFFFFFFFFFFFFF, tags)
            for host, source in zip(batch["host"], batch["html"])
            for element, (content, tags) in Page(source).elements.items()
        ]
        yield pd.DataFrame(rows, columns=["host", "element", "content", "tags"])


def _entropy(elements: DataFrame, what: str) -> DataFrame:
    """Entropy of a column over the pages of each host's elements: 0 if always equal, 1 if never."""
    counts = elements.groupBy("host", "element", what).agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy("host", "element").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    return sums.where("pages > 1").select(
        "host", "element", "pages", (1 - F.col("s") / (F.col("pages") * F.log("pages"))).alias(f"{what}_entropy")
    )


def weighed_elements(pages: DataFrame) -> DataFrame:
    """Per ``host``, the elements of its style tree that are ``unimportant`` and those that are ``important``.

    The first hold nearly the same on all pages of the host, the second differ in text and in tags.
    Elements on fewer than ``LEAST_PAGES`` pages are not judged, but if the host has no more pages than that,
    those that hold nearly the same on at least two are ``repeated``.
    """
    elements = pages.select("host", "html").mapInPandas(_weigh, "host string, element long, content long, tags long")
    folder = work_folder(pages.sparkSession, "style-trees")
    elements.write.parquet(f"{folder}/elements")
    elements = pages.sparkSession.read.parquet(f"{folder}/elements")
    both = _entropy(elements, "content").join(_entropy(elements, "tags").drop("pages"), ["host", "element"])
    importance = both.select("host", "element", "pages", ((F.col("content_entropy") + F.col("tags_entropy")) / 2).alias("importance"))
    small = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < LEAST_PAGES).select("host", F.lit(True).alias("small"))
    low, often = F.col("importance") < LEAST_IMPORTANCE, F.col("pages") >= LEAST_PAGES
    kinds = {"unimportant": often & low, "important": often & (F.col("importance") >= DOUBTED_IMPORTANCE), "repeated": F.col("small") & low}
    importance.where(often | low).join(small, "host", "left").groupBy("host").agg(
        *[F.collect_set(F.when(kind, F.col("element"))).alias(name) for name, kind in kinds.items()]
    ).write.parquet(f"{folder}/weighed")
    return pages.sparkSession.read.parquet(f"{folder}/weighed")  # its size is known now, so Spark can choose the join


def host_of(url: Column) -> Column:
    """The host of an address in lower case, or an empty text."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages``.

    A null or empty html has an empty text. Pages without a readable host are judged as one site.
    Character references are decoded and the white space inside a block becomes one space.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                Page(source).main_text(*(frozenset(() if elements is None else map(int, elements)) for elements in weighed))
                for source, *weighed in zip(batch["html"], batch["unimportant"], batch["important"], batch["repeated"])
            ]
            yield batch[["page_id", "url"]].assign(text=texts)

    joined = rows.join(weighed_elements(rows), "host", "left")
    # As text, since pandas would round long ids in a column with nulls.
    texts = joined.select(F.col("page_id").cast("string"), "url", "html", "unimportant", "important", "repeated").mapInPandas(
        extract, "page_id string, url string, text string"
    )
    return texts.withColumn("page_id", F.col("page_id").cast("long"))


def main_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
