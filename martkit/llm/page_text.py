"""The main text of web pages, by a style tree for each site.

A page is read into text blocks, each with its place: the chain of elements, with their class
names, that hold it.  Elements that say themselves that they are no content (menus, footers,
forms, adverts, comments ...) are left out at once, and where a page marks its article, only
that counts.

The places of all pages of a host are merged into one tree.  A place whose text is the same on
most pages is part of the template: its content has little importance.  Plain paragraphs and
headings also share the importance of the element around them, which is high if its make-up
differs from page to page, as that of an article does.  Blocks in places of low importance are
removed from every page, but never all blocks of a page, and never plain ones of a marked article.

Copies would make an article look like a template, so pages of a host that differ at most in
their headings count as one page in the tree.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.staging import saved
from martkit.llm.url_filter import host
from martkit.session import table

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements and ARIA roles that never hold a page's main text.
OTHER_TAGS = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object option script select style "
                       "svg template textarea title".split())
OTHER_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())

#: Words in class names and ids that say the same.
OTHER_NAMES = frozenset("ad ads adbox advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
                        "notification pager pagination popup promo promoted promotion related share sharing sidebar signup social "
                        "sponsor sponsored subscribe toolbar widget".split())

#: Whole names that say so inside an article, where ids and class names are often made from its
#: titles, sections and topics; the second set only as class names of blocks.
ARTICLE_NAMES = frozenset("comment-form comment-list comments comments-area comments-list comments-section disqus disqus-thread "
                          "newsletter-form newsletter-signup related-article related-articles related-links related-post related-posts "
                          "related-stories share-bar share-buttons share-links sharing-buttons social-buttons social-icons social-links "
                          "social-share".split())
ARTICLE_CLASSES = frozenset("ad ads adbox advert advertisement adverts breadcrumb breadcrumbs comment menu nav navbar newsletter pager "
                            "pagination promo promoted related share sharing sidebar social sponsored subscribe toolbar".split())
WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Scripts and styles with their content, comments, declarations and instructions, also without an end.
UNREAD = re.compile(r"<(script|style)\b.*?(?:</\1[^>]*>|\Z)|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"<[a-zA-Z/]")

BLOCKS = "array<struct<place: bigint, around: bigint, plain: boolean, text: string>>"


def _named_other(tag: str, attrs: dict[str, str | None], in_main: bool) -> bool:
    """Whether an element's class names or id say that it is no main text."""
    classes, ids = (attrs.get("class") or "").split(), (attrs.get("id") or "").split()
    if in_main:
        small = tag in INLINE or tag in HEADINGS
        whole = [{"-".join(WORDS.findall(name)).lower() for name in names} for names in (classes, [] if small else ids)]
        return not ARTICLE_NAMES.isdisjoint(whole[0] | whole[1]) or not (small or ARTICLE_CLASSES.isdisjoint(whole[0]))
    for name in classes + ids:
        words = [w.lower() for w in WORDS.findall(name)]
        for n, w in enumerate(words):
            if w in ("has", "with", "no", "without"):  # a state of the element, such as has-sidebar
                words = words[:n]
                break
        if not OTHER_NAMES.isdisjoint(words):
            return True
    return False


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


#: What stands around a page's outermost elements, in the form of an open element.
TOP = ("", _number(""), True, False, False)


class _Reader(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool, bool]] = []  # tag, place, plain, left out, in the article
        self.text: list[str] = []
        self.blocks: list[tuple[int, int, bool, bool, str]] = []  # place, place around it, plain, in the article, text
        self.headings: set[int] = set()  # places
        self.makeup: dict[int, list[str]] = {}

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            at = next((n for n in range(len(self.open) - 1, -1, -1) if self.open[n][0] not in INLINE), -1)
            _, place, plain, _, in_main = self.open[at] if at >= 0 else TOP
            around = next((self.open[n][1] for n in range(at - 1, -1, -1) if self.open[n][0] not in INLINE), TOP[1])
            self.blocks.append((place, around, plain, in_main, text))

    def close_to(self, n: int) -> None:
        if any(e[0] not in INLINE for e in self.open[n:]):
            self.end_block()
        del self.open[n:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            closes = CLOSES.get(tag, set()) | {"p"}
            for n in range(len(self.open) - 1, -1, -1):
                if self.open[n][0] in closes:
                    self.close_to(n)
                elif self.open[n][0] not in INLINE:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        around = self.open[-1] if self.open else TOP
        got = dict(attrs)
        in_main = around[4] or tag in MAIN or got.get("role") == "main"
        left_out = around[3] or tag in OTHER_TAGS or (tag == "header" and not around[4]) or got.get("role") in OTHER_ROLES
        if tag not in ("html", "body", "main"):
            left_out = left_out or "hidden" in got or got.get("aria-hidden") == "true" or _named_other(tag, got, in_main)
        place, plain = around[1:3]
        if tag not in INLINE:
            label = ".".join([tag, *sorted((got.get("class") or "").split())])
            self.makeup.setdefault(place, []).append(label)
            place, plain = _number(f"{place}/{label}"), "." not in label
            if tag in HEADINGS:
                self.headings.add(place)
        self.open.append((tag, place, plain, left_out, in_main))

    def handle_endtag(self, tag: str) -> None:
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] == tag:
                self.close_to(n)
                return
            if self.open[n][0] not in INLINE and tag in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][3]:
            self.text.append(data)


def readable(html: str) -> str:
    """A page without what browsers don't show as text, nor a last tag that never ends."""
    html = UNREAD.sub(lambda m: f"<{m[1]}></{m[1]}>" if m[1] else "", html)
    tail = TAG.search(html, html.rfind(">") + 1)
    return html[:tail.start()] if tail else html


def page_blocks(html: str | None) -> dict:
    """The candidate blocks of a page, and the make-up of the elements around them.

    ``marked`` says whether they are those of a marked article.  ``body`` is a number for their
    places and texts without the headings.
    """
    reader = _Reader()
    reader.feed(readable(html or ""))
    reader.close()
    reader.end_block()
    blocks = [b for b in reader.blocks if b[3]] or reader.blocks
    body = "\n".join(f"{place} {text}" for place, _, _, _, text in blocks if place not in reader.headings)
    makeup = {around: _number("|".join(reader.makeup.get(around, []))) for around in {b[1] for b in blocks}}
    return {"blocks": [{"place": place, "around": around, "plain": plain, "text": text} for place, around, plain, _, text in blocks],
            "makeups": [{"around": around, "makeup": m} for around, m in makeup.items()],
            "marked": any(b[3] for b in blocks), "body": _number(body)}


def low_importance(read: DataFrame, least_pages: int = 5, threshold: float = 0.2) -> DataFrame:
    """``(host, places)``: the places of low importance in each host's style tree.

    ``read`` has ``host``, ``blocks``, ``makeups`` and ``body``; pages of a host with the same
    ``body`` count once.  Only places around which at least ``least_pages`` pages have an element
    are judged.
    """
    texts = F.array_distinct(F.transform("blocks", lambda b: F.struct(
        b["place"].alias("place"), b["around"].alias("around"), b["plain"].alias("plain"), F.xxhash64(b["text"]).alias("text"))))
    read = saved(read.select("host", "body", F.struct("makeups", texts.alias("texts")).alias("page"))
                 .groupBy("host", "body").agg(F.min("page").alias("page")).select("host", "page.*"), "distinct-pages")
    styles = read.select("host", F.explode("makeups").alias("m")).groupBy("host", "m.around", "m.makeup").agg(F.count("*").alias("n"))
    elements = styles.groupBy("host", "around").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    elements = elements.where(F.col("pages") >= least_pages).select(
        "host", "around", "pages", (1 - F.col("nlogn") / F.col("pages") / F.log("pages")).alias("variety"))
    seen = read.select("host", F.explode("texts").alias("b"))
    counted = seen.groupBy("host", "b.place", "b.around", "b.plain", "b.text").agg(F.count("*").alias("n"))
    places = counted.groupBy("host", "place", "around", "plain").agg(F.avg(F.log("n")).alias("repeats"))
    content = 1 - F.col("repeats") / F.log("pages")
    importance = F.when(F.col("plain"), F.greatest(content, F.col("variety"))).otherwise(content)
    low = places.join(elements, ["host", "around"]).where(importance < threshold)
    return low.groupBy("host").agg(F.collect_set("place").alias("places"))


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", **options: float) -> DataFrame:
    """Replace the HTML column by ``text``, the page's main text.

    White space inside a block becomes one space, and blocks are joined by two line breaks.  A
    null page is empty, and an empty page has an empty text.  Pages without a host form one
    site.  Repeated pages count once each; an empty table stays empty.
    """

    @F.arrow_udf(f"struct<blocks: {BLOCKS}, makeups: array<struct<around: bigint, makeup: bigint>>, marked: boolean, body: bigint>")
    def read(pages: pa.Array) -> pa.Array:
        found = [page_blocks(p) for p in pages.to_pylist()]
        block = pa.struct([("place", pa.int64()), ("around", pa.int64()), ("plain", pa.bool_()), ("text", pa.string())])
        makeup = pa.struct([("around", pa.int64()), ("makeup", pa.int64())])
        types = {"blocks": pa.list_(block), "makeups": pa.list_(makeup), "marked": pa.bool_(), "body": pa.int64()}
        return pa.StructArray.from_arrays([pa.array([f[name] for f in found], kind) for name, kind in types.items()], list(types))

    kept = [c for c in pages.columns if c not in (html, "text")]
    parsed = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), host(url).alias("host"), read(F.col(html)).alias("read"))
    parsed = saved(parsed.select("page", "host", "read.*"), "page-blocks")
    low = saved(low_importance(parsed, **options), "low-importance")
    important = F.filter("blocks", lambda b: (F.col("marked") & b["plain"]) | ~F.coalesce(F.array_contains("places", b["place"]), F.lit(False)))
    chosen = F.when(F.size(important) > 0, important).otherwise(F.col("blocks"))
    return parsed.join(low, "host", "left").select("page.*", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n\n").alias("text"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    texts = main_texts(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
