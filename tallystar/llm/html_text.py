"""The main text of web pages, without the templates of their sites.

Every element's subtree is hashed.  Spark counts on how many pages of a host
each hash occurs, and boxes (menus, notices, footers and the like) that recur
on many pages of their host are deleted.  Copies of a page, which have the same
main text, count as one, or else their content would pass for a template.  Paragraphs and headings are content
even when several pages quote them, so only boxes are counted.  Elements that
never hold main text go by their tag or role.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import as_bytes, map_batches, read_table, slices, without
from tallystar.session import new_run_root

MIN_PAGES = 5
MIN_SHARE = 0.2

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open paragraph.
_BLOCKS = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                    "h6 header hr main menu nav ol p pre section table ul".split())
# An element of the first kind ends an open one of the second kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BOXES = frozenset("aside center details dialog div footer form header menu nav ol section table ul".split())
_NEVER = frozenset("aside button dialog footer form head header menu nav select".split()) | _RAW
_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
_SIGNS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_STOP = re.compile("[>\"']")
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)


class Element:
    """A node of the page: its tag, whether it may hold main text, and its parts in order."""

    __slots__ = ("tag", "dropped", "parts", "hash")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.dropped, self.parts, self.hash = tag, dropped, [], None

    def elements(self, inside: Callable[[Element], bool] = lambda element: True) -> Iterator[Element]:
        """All elements below this one in page order; those below an element only if `inside` says so.

        Pages may be nested thousands deep, so no function here calls itself.
        """
        waiting = [self]
        while waiting:
            element = waiting.pop()
            if element is not self:
                yield element
            if element is self or inside(element):
                waiting += [part for part in reversed(element.parts) if isinstance(part, Element)]


class _Tags:
    """Finds where tags and comments end, in time that grows with the page and not with its square."""

    def __init__(self, page: str):
        self.page = page
        self.last = {mark: page.rfind(mark) for mark in (">", '"', "'", "-->")}

    def end(self, at: int) -> int:
        """The place past the tag or comment that begins at `at`; -1 if the page ends before."""
        if self.page.startswith("<!--", at):
            return self.page.index("-->", at + 4) + 3 if self.last["-->"] >= at + 4 else -1
        quotes = self.page[at + 1] not in "!?/"
        while at <= self.last[">"]:
            stop = _STOP.search(self.page, at)
            mark, at = stop[0], stop.end()
            if mark == ">":
                return at
            # A quote that is never closed is an ordinary character.
            if quotes and self.last[mark] >= at:
                at = self.page.index(mark, at) + 1
        return -1


class _Open(list):
    """The open elements, innermost last, with how many there are of each tag."""

    def __init__(self, root: Element):
        super().__init__([root])
        self.tags = Counter()

    def open(self, element: Element) -> None:
        self.append(element)
        self.tags[element.tag] += 1

    def close(self, tags: set[str], until: set[str] | frozenset[str]) -> None:
        """Close the innermost open element with one of the tags, unless one of `until` is met first."""
        if not any(self.tags[tag] for tag in tags):
            return
        for depth in range(len(self) - 1, 0, -1):
            if self[depth].tag in tags:
                self.tags.subtract(element.tag for element in self[depth:])
                del self[depth:]
                return
            if self[depth].tag in until:
                return


def _dropped(tag: str, attributes: str) -> bool:
    if tag in _NEVER:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for name, *values in _MARKS.findall(attributes):
        value = "".join(values)
        if value.lower() in _ROLES if name.lower() == "role" else _SIGNS.search(value):
            return True
    return False


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are mended as browsers do in the main."""
    root, tags = Element("#page"), _Tags(page)
    open_, at, raw_ends = _Open(root), 0, {}
    while at < len(page):
        begin = page.find("<", at)
        while begin >= 0 and not (page[begin + 1:begin + 2].isascii() and (
                page[begin + 1:begin + 2].isalpha() or page[begin + 1:begin + 2] in ("!", "?")
                or page[begin + 1:begin + 2] == "/" and page[begin + 2:begin + 3].isalpha())):
            begin = page.find("<", begin + 1)
        text = page[at:begin if begin >= 0 else len(page)]
        if text:
            open_[-1].parts.append(text)
        at = tags.end(begin) if begin >= 0 else -1
        if at < 0:  # a tag that the end of the page cuts off is no text
            break
        name = _NAME.match(page, begin, at)
        if name is None:
            continue
        tag = name[1].lower()
        if page[begin + 1] == "/":
            open_.close({tag}, set() if tag not in _INLINE else _BLOCKS)
            continue
        attributes = page[name.end():at - 1]
        if tag in _BLOCKS:
            open_.close({"p"}, _BLOCKS - {"p"})
        if tag in _SIBLINGS:
            open_.close(_SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
        element = Element(tag, _dropped(tag, attributes))
        open_[-1].parts.append(element)
        if tag in _RAW:
            end = None
            if raw_ends.get(tag, True):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                raw_ends[tag] = end is not None
            element.parts.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in _VOID and not attributes.endswith("/"):
            open_.open(element)
    return root


def hash_subtrees(root: Element) -> None:
    """Set the hash of each element's tags and text, white space aside."""
    # In reverse page order, an element comes after all those below it.
    for element in reversed([root, *root.elements()]):
        digest = hashlib.blake2b(element.tag.encode("utf-8", "surrogatepass"), digest_size=8)
        for part in element.parts:
            if isinstance(part, Element):
                digest.update(part.hash.to_bytes(8, "little", signed=True))
            elif text := " ".join(part.split()):
                digest.update(b"\0" + text.encode("utf-8", "surrogatepass"))
        element.hash = int.from_bytes(digest.digest(), "little", signed=True)


def boxes(root: Element) -> Iterator[Element]:
    """Elements whose recurrence marks a site template."""
    return (element for element in root.elements() if element.tag in _BOXES)


def main_text(root: Element, template: frozenset[int]) -> str:
    """Text of the article, or of the page if it has none, with one space for any white space."""
    pieces: list[str] = []
    waiting: list[Element | str] = [*reversed(_articles(root) or [root])]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            pieces.append(html.unescape(part) if "&" in part else part)
        elif not (part.dropped or template and part.tag in _BOXES and part.hash in template):
            edge = [] if part.tag in _INLINE else [" "]
            waiting += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(pieces).split())


def _articles(root: Element) -> list[Element]:
    """The outermost article elements, else the first main element, outside of what is dropped."""
    found = [element for element in root.elements(lambda e: not e.dropped and e.tag != "article")
             if element.tag in ("article", "main") and not element.dropped]
    return [e for e in found if e.tag == "article"] or found[:1]


_SEEN = T.StructType([T.StructField("host", T.StringType()), T.StructField("subtree", T.LongType()),
                      T.StructField("page", T.LongType())])


def _host(url: str) -> F.Column:
    """The host of an address; an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """For each host the subtrees that recur on at least `min_pages` and `min_share` of its pages.

    `pages` has `host` and `html`.  A subtree counts once for all pages with the
    same main text; hash 0 counts the pages themselves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int, int]] = set()
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), as_bytes(batch.column("html")), strict=True):
                root = parse((page or b"").decode("utf-8", "replace"))
                hash_subtrees(root)
                text = main_text(root, frozenset()).encode("utf-8", "surrogatepass")
                key = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)
                seen.update((host, subtree, key) for subtree in {0, *(box.hash for box in boxes(root))})
            if len(seen) > 200_000:
                yield _batch(seen)
                seen.clear()
        if seen:
            yield _batch(seen)

    def _batch(seen: set[tuple[str, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*seen, strict=True), (pa.string(), pa.int64(), pa.int64()),
                                                            strict=True)], names=_SEEN.fieldNames())

    path = new_run_root(pages.sparkSession, "subtree-counts")
    map_batches(pages.select("host", "html"), run, _SEEN).distinct().groupBy("host", "subtree") \
        .agg(F.count("*").alias("pages")).where((F.col("pages") >= min_pages) | (F.col("subtree") == 0)).write.parquet(path)
    counted = pages.sparkSession.read.parquet(path)
    totals = counted.where("subtree = 0").select(F.col("host").alias("of"), F.col("pages").alias("total"))
    # A page has few boxes, so only so many can be on a given share of all pages.
    return counted.where("subtree <> 0").join(totals, F.col("host") == F.col("of")) \
        .where(F.col("pages") >= min_share * F.col("total")).groupBy("host").agg(F.collect_list("subtree").alias("template"))


_TEXT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Pages with their main `text` and its length in characters, `n_chars`.

    `pages` has `url` and `html`; its other columns stay, and `html` goes.  A
    null or empty page has an empty text.  Pages without a host form one site.
    Repeated pages each keep their row, and count once towards templates.
    """
    pages = without(pages, ["host", "template", *_TEXT.fieldNames()]).withColumn("host", _host("url"))
    # As a written table the templates have a known size, by which Spark
    # chooses between a broadcast and a shuffle.
    path = new_run_root(pages.sparkSession, "site-templates")
    site_templates(pages, min_pages, min_share).write.parquet(path)
    joined = pages.join(pages.sparkSession.read.parquet(path), "host", "left").drop("host")
    kept = [f for f in joined.schema.fields if f.name not in ("html", "template")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = []
                for page, template in zip(as_bytes(part.column("html")), part.column("template").to_pylist(),
                                          strict=True):
                    root = parse((page or b"").decode("utf-8", "replace"))
                    if template:
                        hash_subtrees(root)
                    texts.append(main_text(root, frozenset(template or ())))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())],
                    names=[*(f.name for f in kept), *_TEXT.fieldNames()])

    return map_batches(joined, run, T.StructType([*kept, *_TEXT.fields]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
