"""Main text of web pages, with the template of each host deduced from its pages.

Pages of one host are filled from a template. The strings of a template occur
equally often in the same pages, so they share one occurrence vector. Every
element path and every text, inside the article too, gets a hash of its vector;
those with the same hash form a class. A class that many pages of the host, or
of one layout of the host, hold belongs to the template, and its texts are
dropped. Pages are of one layout if they have the same containers with the same
names. What remains are the slots. Slots inside menus, adverts, notices, forms,
comments and the like are told by their elements and names, and the article
fills the others. An element that holds most of the article is none of those,
whatever its name.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.operators.ordering import checkpointed

#: A class must be in at least so many pages, and in this share of the pages of its host or layout.
MIN_PAGES = 4
MIN_SHARE = 0.5
MIN_CLASS_SIZE = 2

_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>"
    r"|<(script|style|template|noscript|svg|textarea|select|title|iframe|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
_CONTAINERS = {*_ARTICLE, *"body div section header footer nav aside form table ul ol dl".split()}
_BESIDE = set("nav aside footer form menu dialog button".split())
_BESIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav"
    " navbar navigation newsletter notice notification popup promo related replies respond search share sharing sidebar social sponsor sponsored"
    " subscribe widget".split()
)


#: Answers to an article can be longer than the article.
_ANSWERS = set("comment comments disqus replies respond".split())


#: Words that say how something is laid out, not what it is about: "related-posts" stands beside an article, "related-work" is a part of one.
_LAYOUT = set(
    "area articles bar block body box btn button buttons container content count form global group header heading icon icons inner item items left"
    " link links list main outer page panel post posts primary reader row secondary section site slot text title top bottom right user with wrap wrapper"
    .split()
)


def _names(attributes: str) -> set[str]:
    return {part for m in _NAMES.finditer(attributes) for part in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}


def _telling_names(attributes: str) -> set[str]:
    """Words of those classes, ids and roles that speak of layout alone."""
    found = set()
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            parts = {part for part in re.split(r"[_-]+", name) if part and not part.isdigit()}
            if parts <= _BESIDE_NAMES | _LAYOUT:
                found |= parts
    return found


def _is_beside(tag: str, names: set[str], in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if tag in _BESIDE or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", *_ARTICLE) and not names.isdisjoint(_BESIDE_NAMES)


@dataclass(eq=False)
class _Beside:
    """An element that seems to stand beside the article, with the text it holds."""

    may_hold_page: bool
    holds_article: bool = False
    n_blocks: int = 0
    n_chars: int = 0
    n_article_chars: int = 0


class Page(NamedTuple):
    """Blocks in order, as (path, text, in article), without those beside the article; paths of all elements; and a name of the layout."""

    blocks: list[tuple[str, str, bool]]
    paths: list[str]
    layout: str


def read_page(html: str | None) -> Page:
    page = _HIDDEN.sub(" ", html or "")
    blocks: list[tuple[str, str, bool, tuple[_Beside, ...]]] = []
    paths: list[str] = []
    containers: set[str] = set()
    open_tags: list[tuple[str, str, bool, tuple[_Beside, ...]]] = [("", "", False, ())]  # tag, path, in article, beside it
    words: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            _, path, in_article, beside = open_tags[-1]
            blocks.append((path, text, in_article, beside))
            for element in beside:
                element.n_blocks += 1
                element.n_chars += len(text)
                element.n_article_chars += len(text) * in_article

    at = 0
    for m in _TAG.finditer(page):
        words.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in _INLINE and tag != "br":
            continue
        close_block()
        if m[1]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
            if depth:
                del open_tags[depth:]
        elif tag not in _VOID:
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and open_tags[-1][0] == tag:
                open_tags.pop()
            _, path, in_article, beside = open_tags[-1]
            path = f"{path}/{tag}"
            paths.append(path)
            names = _names(m[3]) if m[3] else set()
            if tag in _CONTAINERS and not in_article:
                containers.add(" ".join([path, *sorted(name for name in names if name.isalpha())]))
            if tag in _ARTICLE:
                for element in beside:
                    element.holds_article = True
            if in_article and names:
                names = _telling_names(m[3])
            if _is_beside(tag, names, in_article):
                beside = (*beside, _Beside((tag == "form" or tag not in _BESIDE and tag != "header") and names.isdisjoint(_ANSWERS)))
            open_tags.append((tag, path, in_article or tag in _ARTICLE, beside))
    words.append(page[at:])
    close_block()

    n_chars = sum(len(text) for _, text, _, _ in blocks)
    n_article_chars = sum(len(text) for _, text, in_article, _ in blocks if in_article)

    def holds_page(element: _Beside) -> bool:
        if n_article_chars:
            return element.holds_article and 2 * element.n_article_chars > n_article_chars
        return element.may_hold_page and element.n_blocks > 1 and 2 * element.n_chars > n_chars

    return Page([block[:3] for block in blocks if all(map(holds_page, block[3]))], paths, "\n".join(sorted(containers)))


_BLOCK = T.StructType([T.StructField("path", T.StringType()), T.StructField("text", T.StringType())])
_ARROW_BLOCKS = pa.struct([("layout", pa.string()), ("blocks", pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())])))])
_ARROW_TOKENS = pa.struct([("layout", pa.string()), ("page", pa.string()), ("tokens", pa.list_(pa.string()))])


def _short_hash(layout: str) -> str:
    return hashlib.blake2b(layout.encode("utf-8", "replace"), digest_size=8).hexdigest()


@F.arrow_udf(T.StructType([T.StructField("layout", T.StringType()), T.StructField("blocks", T.ArrayType(_BLOCK))]))
def _blocks(html: pa.Array) -> pa.Array:
    """Blocks that may belong to the article: those inside it, or all if the page marks none."""
    out = []
    for page in html:
        blocks, _, layout = read_page(page.as_py())
        article = [b for b in blocks if b[2]]
        out.append({"layout": _short_hash(layout), "blocks": [{"path": path, "text": text} for path, text, _ in article or blocks]})
    return pa.array(out, _ARROW_BLOCKS)


@F.arrow_udf(T.StructType([T.StructField("layout", T.StringType()), T.StructField("page", T.StringType()), T.StructField("tokens", T.ArrayType(T.StringType()))]))
def _template_tokens(html: pa.Array) -> pa.Array:
    """What may belong to a template: element paths, and texts with their paths. Pages of equal texts have one name."""
    out = []
    for page in html:
        blocks, paths, layout = read_page(page.as_py())
        texts = [f"{path}\n{text}" for path, text, _ in blocks]
        out.append({"layout": _short_hash(layout), "page": _short_hash("\n".join(texts)), "tokens": [*paths, *texts]})
    return pa.array(out, _ARROW_TOKENS)


def _frequent_texts(vectors: DataFrame, sizes: DataFrame, group: list[str], name: str) -> DataFrame:
    """Texts in classes that are in enough pages of their group, as one list a group."""
    frequent = vectors.join(sizes, group).filter((F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SHARE * F.col("group_pages")))
    classes = frequent.groupBy(*group, "vector").agg(F.count("*").alias("size"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    return classes.filter(F.col("size") >= MIN_CLASS_SIZE).groupBy(*group).agg(F.flatten(F.collect_list("texts")).alias(name))


def host_templates(pages: DataFrame) -> DataFrame:
    """Return (host, layout, template): hashes of the texts in the template of each layout. ``pages`` holds host and html.

    Pages with the same texts count as one, so that copies of an article are no template.
    """
    read = pages.select("host", _template_tokens("html").alias("read")).select("host", "read.*")
    tokens = read.select("host", "layout", "page", F.explode("tokens").alias("token"))
    tokens = tokens.select("host", "layout", F.xxhash64("page").alias("page"), F.xxhash64("token").alias("token"), F.contains("token", F.lit("\n")).alias("is_text"))
    counts = tokens.groupBy("host", "layout", "page", "token", "is_text").count()
    by_layout = checkpointed(
        counts.groupBy("host", "layout", "token", "is_text").agg(F.expr("bit_xor(xxhash64(page, count))").alias("vector"), F.count("*").alias("pages"))
    )
    by_host = by_layout.groupBy("host", "token", "is_text").agg(F.expr("bit_xor(vector)").alias("vector"), F.sum("pages").alias("pages"))
    # Every page with an element has its first path, and no token is in more pages.
    layouts = by_layout.groupBy("host", "layout").agg(F.max("pages").alias("group_pages"))
    hosts = layouts.groupBy("host").agg(F.sum("group_pages").alias("group_pages"))
    found = layouts.join(_frequent_texts(by_host, hosts, ["host"], "of_host"), "host", "left")
    found = found.join(_frequent_texts(by_layout, layouts, ["host", "layout"], "of_layout"), ["host", "layout"], "left")
    none = F.array().cast("array<bigint>")
    return found.select("host", "layout", F.array_union(F.coalesce("of_host", none), F.coalesce("of_layout", none)).alias("template"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row: the article, its blocks joined by one space.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page has an empty text. Pages without a host in
    their url are taken as one host. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # Written out, so that the join can split a host that holds very many pages.
    templates = checkpointed(host_templates(pages.select("host", "html")))
    read = pages.select("page_id", "url", "host", _blocks("html").alias("read")).select("page_id", "url", "host", "read.*")
    blocks = read.join(templates, ["host", "layout"], "left")

    def in_slot(block: Column) -> Column:
        token = F.xxhash64(F.concat(block["path"], F.lit("\n"), block["text"]))
        return ~F.coalesce(F.array_contains("template", token), F.lit(False))

    def heads_slot(block: Column, i: Column) -> Column:
        """Articles of one host can share headings, such as Introduction; those inside an article stay if its own text follows."""
        heading = block["path"].rlike("/(article|main)/(.*/)?h[1-6]$")
        return heading & F.coalesce(in_slot(F.get("blocks", i + 1)), F.lit(False)) & (i + 1 < F.size("blocks"))

    kept = F.filter("blocks", lambda block, i: in_slot(block) | heads_slot(block, i))
    return blocks.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
