"""Main text of web pages by a site style tree.

The DOM trees of a host's pages are merged by tag path, and each text at a path is a leaf. A leaf that many pages show
has a high entropy over the pages and so a low importance; such leaves are removed from each page, along with
branches whose markup declares them to be furniture. In a declared article a leaf has to be
half as important to stay, and an article made up mostly of repeated leaves is a copy, which stays whole.
"""

from __future__ import annotations

import collections
import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe",
                  "svg", "button", "select", "textarea", "dialog", "menu", "object", "canvas", "audio", "video"}
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
                   "comment", "comments", "consent", "cookie", "cookies", "footer", "header", "masthead", "menu",
                   "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                   "reply", "replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# inside the main part, and more so inside an article, other names may stand for its own parts, such as its header
IN_MAIN = FURNITURE_NAMES - {"banner", "footer", "header", "masthead", "menu", "widget"}
IN_ARTICLES = IN_MAIN - {"cookie", "cookies", "notice"}
LONGEST_PATH = 1000
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "label"}
HOST_PARTS = 64  # a busy host's pages are dealt over so many tasks
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CLOSES = {"li": {"ul", "ol", "menu"}, "td": {"tr"}, "th": {"tr"}, "tr": {"table", "tbody", "thead"}, "dd": {"dl"}, "dt": {"dl"}}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b(?:\"[^\"<]*\"|'[^'<]*'|\"[^\"]{0,999}\"|'[^']{0,999}'|[^'\"<>])*+>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"<]*\"|'[^'<]*'|\"[^\"]{0,999}\"|'[^']{0,999}'|[^'\"<>])*+)>|<[!?][^<>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)

Block = tuple[str, bool, str]  # tag path, whether it lies in a declared article, text


def _declared(attributes: str) -> tuple[set[str], bool]:
    """The class, id and role names of an element, in lower case, and whether it is hidden."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    names = {name for key in ("class", "id", "role") for name in values.get(key, "").lower().split()}
    return names, ("hidden" in values and values["hidden"].lower() != "until-found"
                   or values.get("aria-hidden", "").strip().lower() == "true"
                   or bool(_NOT_SHOWN.search(values.get("style", ""))))


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, those in declared furniture left out."""
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]  # tag, path, main part (1) or article (2), furniture
    blocks, parts, at, open_ = [], [], stack[0], collections.Counter()

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not at[3]:
            blocks.append((at[1], at[2] > 0, text))
        parts.clear()

    for m in _TOKEN.finditer(page):
        end, tag, attributes, text = m.group(2, 3, 4, 5)
        if text is not None:
            parts.append(text)
            continue
        tag = (tag or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        close()
        if end:
            closed = "" if open_[tag] else tag
            while closed != tag:
                closed = stack.pop()[0]
                open_[closed] -= 1
        elif tag not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in CLOSES:
                open_[stack.pop()[0]] -= 1
            _, path, article, furniture = stack[-1]
            names, hidden = _declared(attributes) if attributes else (set(), False)
            article = 2 if tag == "article" else article or int(tag == "main" or "main" in names)
            # scripts show a hidden body once the page is loaded
            furniture = (furniture or tag in FURNITURE_TAGS or tag == "header" and not article
                         or tag not in ("html", "body") and (hidden or bool(names & (FURNITURE_NAMES, IN_MAIN, IN_ARTICLES)[article])))
            # a name with digits tells pages apart, not places on a page
            path += f"/{tag}{'.'.join(['', *sorted(n for n in names if not any(map(str.isdigit, n)))])}"
            if len(path) > LONGEST_PATH:
                path = hashlib.sha256(path.encode("utf-8", "replace")).hexdigest()
            stack.append((tag, path, article, furniture))
            open_[tag] += 1
        at = stack[-1]
    close()
    return blocks


def _leaf(block: Block) -> int:
    """Hash of a block's path and text; it is odd in a declared article."""
    path, article, text = block
    digest = hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) & ~1 | article


def _page_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = [sorted({_leaf(block) for block in text_blocks(page.as_py() or "")}) for page in batch["html"]]
        yield pa.record_batch([batch["host"], pa.array(leaves, pa.list_(pa.int64()))], ["host", "leaves"])


def _kept(blocks: list[Block], low: set[int]) -> list[str]:
    """The texts of a page without its leaves of low importance."""
    repeated = [_leaf(block) in low for block in blocks] if low else [False] * len(blocks)
    size = sum(len(text) for _, article, text in blocks if article)
    copied = 2 * sum(len(text) for (_, article, text), again in zip(blocks, repeated) if article and again) > size
    kept = [text for (_, article, text), again in zip(blocks, repeated) if not again or article and copied]
    return kept or [text for *_, text in blocks]


def main_text(pages: DataFrame, least_importance: float = 0.5) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded, white space in a block becomes one space and blocks are joined by one.
    A null or empty page has an empty text. If every block of a page is of low importance, as on a host that repeats
    one page, all of them stay. Two pages alone do not make a notice of what their articles share. Pages without a host
    are merged as one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    # copies of a page count once, or a much repeated one would outweigh its site
    shown = hosted.select("host", "html").mapInArrow(_page_leaves, "host string, leaves array<long>").distinct()
    sites = shown.groupBy("host").agg(F.count(F.lit(1)).alias("m"))
    counts = shown.select("host", F.explode("leaves").alias("leaf")).groupBy("host", "leaf").agg(F.count(F.lit(1)).alias("k"))
    # entropy of a leaf over the k of m different pages that show it, in units of log m
    importance = 1 - F.log("k") / F.log(F.greatest("m", F.lit(2)))
    article = F.col("leaf").bitwiseAND(F.lit(1)) == 1
    low = (counts.where("k > 1").join(sites, "host")
           .where(F.when(article, (F.col("k") > 2) & (importance < least_importance / 2)).otherwise(importance < least_importance))
           .groupBy("host").agg(F.collect_list("leaf").alias("low")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, low_leaves in zip(batch["html"], batch["low"]):
                texts.append(" ".join(_kept(text_blocks(page.as_py() or ""), set(low_leaves.as_py() or ()))))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    # the repeated leaves of a host are few next to its pages, so they are copied and its pages spread
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int")
    low = low.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (hosted.withColumn("part", part).join(low, ["host", "part"], "left").select("page_id", "url", "html", "low")
            .withColumn("page_id", F.col("page_id").cast("long"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
