"""Captured listing and article pages to issue links and clean issue text.

Listing anchors are found with JVM regular expressions; dates are resolved
with built-in date functions.  Article pages go through the HTML helper in
``mapInArrow`` once, and the layout rebuild, fragment merging, heading repair
and boilerplate filter run as array expressions inside each capture's row.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from shirase.functions.html import locate_content
from shirase.functions.text import KANJI, fold_digits, rstrip_ws, strip_ws
from shirase.profile import DEFAULT_PROFILE, Profile

# What a browser doesn't show: comments, scripts and styles.
UNSEEN = r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>"
# Attributes up to the end of a tag; a quoted value may hold a >. Nothing here gives back what it
# has matched, so tags of any length pass.
ATTRIBUTES = r"""(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?"""
ANCHOR = rf"(?is)<a{ATTRIBUTES}>.*?</a\s*>"
HREF = r"""(?is)^<a(?:[^>"'\s]++|"[^"]*+"|'[^']*+'|\s++(?!href\s*=))*+\s+href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
ANCHOR_TAGS = rf"(?is)^<a{ATTRIBUTES}>|</a\s*>$"


def anchor_href(anchor: F.Column) -> F.Column:
    """An anchor's href as written; NULL if it has none or an empty one."""
    return F.coalesce(*(F.nullif(F.regexp_extract(anchor, HREF, i), F.lit("")) for i in (1, 2, 3)))


def anchor_text(anchor: F.Column) -> F.Column:
    """An anchor's text without tags, trimmed."""
    return strip_ws(F.regexp_replace(F.regexp_replace(anchor, ANCHOR_TAGS, ""), r"<[^>]*>", ""))


def issue_links(listing_pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Issue links of each listing page in document order, repeats kept.

    Output: page_id, pos, title, url (plus the page's url and fetched_at as
    ``page_url`` and ``page_fetched_at``).
    """
    anchors = listing_pages.select(
        "page_id",
        F.col("url").alias("page_url"),
        F.col("fetched_at").alias("page_fetched_at"),
        F.regexp_extract_all(F.regexp_replace("html", UNSEEN, ""), F.lit(ANCHOR), 0).alias("anchors"),
    )
    parsed = anchors.select(
        "page_id", "page_url", "page_fetched_at",
        F.transform(
            "anchors",
            lambda a: F.struct(anchor_href(a).alias("url"), anchor_text(a).alias("title")),
        ).alias("anchors"),
    )
    kept = parsed.select(
        "page_id", "page_url", "page_fetched_at",
        F.filter(
            "anchors",
            lambda s: s["url"].isNotNull()
            & s["title"].startswith(profile.link_prefix)
            & (F.instr(s["title"], profile.link_marker) > 0),
        ).alias("links"),
    )
    out = kept.select("page_id", "page_url", "page_fetched_at", F.posexplode_outer("links").alias("pos", "link"))
    return out.where(F.col("pos").isNotNull()).select(
        "page_id", "pos", F.col("link.title").alias("title"), F.col("link.url").alias("url"), "page_url", "page_fetched_at"
    )


def resolve_issue_date(links: DataFrame) -> DataFrame:
    """Add issue_date from the title's （M月D日付）, the year inferred from the
    listing's capture date; NULL when absent or impossible."""
    folded = fold_digits(F.col("title"))
    pat = r"（([0-9]{1,2})月([0-9]{1,2})日付）"
    m = F.regexp_extract(folded, pat, 1)
    d = F.regexp_extract(folded, pat, 2)
    as_of = F.to_date("page_fetched_at")
    month = m.cast("int")
    year = F.when(month > F.month(as_of), F.year(as_of) - 1).otherwise(F.year(as_of))
    text = F.concat_ws("-", year.cast("string"), m, d)
    issue_date = F.when(folded.rlike(pat), F.try_to_date(text, "y-M-d"))
    return links.withColumn("issue_date", issue_date)


def listing_edition(url: F.Column) -> F.Column:
    """First path segment of a URL."""
    return F.split(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/([^?#]*)", 1), "/").getItem(0)


# ----------------------------------------------------------------- article pages

CONTENT_FIELDS = "selector string, inner_html string, content string"
# So many pages are Python objects at a time; Spark's batches hold thousands.
PAGES_AT_ONCE = 64
# Replacement and control characters.
UNPRINTED = re.compile("[\x00-\x1f\ufffd]+")


def in_parts(column: pa.Array) -> Iterator[pa.Array]:
    """The column in short pieces, at least one."""
    return (column.slice(i, PAGES_AT_ONCE) for i in range(0, max(len(column), 1), PAGES_AT_ONCE))


def main_content(article_pages: DataFrame, profile: Profile = DEFAULT_PROFILE, keep: tuple[str, ...] = ("capture_id",)) -> DataFrame:
    """``keep`` columns plus selector, inner_html and content of each capture.

    The columns in ``keep`` pass through the Python step untouched, so callers
    need no join to bring them back.
    """
    element_id = profile.content_element_id
    selectors = tuple(profile.content_selectors)
    keep = tuple(keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in article_pages.select(*keep).schema.fields)
    schema = f"{schema}, {CONTENT_FIELDS}"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                found = [locate_content(h, element_id, selectors) for h in part.column(len(keep)).to_pylist()]
                fields = [pa.array([f[i] for f in found], pa.string()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *fields], [*keep, "selector", "inner_html", "content"])

    pages = article_pages.select(*keep, "html")
    return pages.mapInArrow(locate, schema)


@arrow_udf(StringType())
def _nfc_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in in_parts(batch):
            yield pa.array([None if x is None else unicodedata.normalize("NFC", UNPRINTED.sub("", x)) for x in part.to_pylist()], pa.string())


def clean_unicode(c: F.Column) -> F.Column:
    """NFC text without U+FFFD and characters below U+0020 (Arrow-batched)."""
    return _nfc_clean(c)


def layout_lines(inner_html: F.Column, marker: str = "さん（") -> F.Column:
    """Lines of a column rebuilt from its inner HTML (array<string>)."""
    t = F.regexp_replace(inner_html, r"(?i)<br\s*/?>", "\n")
    t = F.regexp_replace(t, r"<[^>]+>", "")
    t = F.translate(t, "\u3000", " ")
    t = F.regexp_replace(t, r"(?<!\n)■", "\n■")
    t = F.regexp_replace(t, r"(?<!\n)◇", "\n◇")
    t = F.regexp_replace(t, rf"。(?!\n)(?={KANJI}{{1,8}}[^。\n]{{0,25}}?{marker})", "。\n")
    lines = F.transform(F.split(t, "\n", -1), lambda x: rstrip_ws(x))
    return F.filter(lines, lambda x: strip_ws(x) != F.lit(""))


def merge_fragments(lines: F.Column) -> F.Column:
    """Join runs of single-kanji lines onto the following line."""
    frag = rf"^{KANJI}$"
    init = F.struct(F.lit("").alias("buf"), F.array().cast("array<string>").alias("out"))

    def step(acc, x):
        return F.when(
            x.rlike(frag), F.struct(F.concat(acc["buf"], x).alias("buf"), acc["out"].alias("out"))
        ).otherwise(
            F.struct(F.lit("").alias("buf"), F.concat(acc["out"], F.array(F.concat(acc["buf"], x))).alias("out"))
        )

    def finish(acc):
        return F.when(acc["buf"] != F.lit(""), F.concat(acc["out"], F.array(acc["buf"]))).otherwise(acc["out"])

    return F.aggregate(lines, init, step, finish)


def repair_split_headings(lines: F.Column) -> F.Column:
    """``■ name`` (no ■ in characters 2–15) followed by a lone ``■`` becomes
    ``■ name ■``; applied left to right, a merged pair is consumed."""
    n = F.size(lines)
    init = F.struct(F.lit(False).alias("skip"), F.array().cast("array<string>").alias("out"))

    def step(acc, i):
        x = F.get(lines, i)
        nxt = F.get(lines, i + 1)
        merge = (
            x.startswith("■")
            & (F.instr(F.substring(x, 2, 14), "■") == 0)
            & F.coalesce(nxt == F.lit("■"), F.lit(False))
        )
        return F.when(acc["skip"], F.struct(F.lit(False).alias("skip"), acc["out"].alias("out"))).when(
            merge, F.struct(F.lit(True).alias("skip"), F.concat(acc["out"], F.array(F.concat(rstrip_ws(x), F.lit(" ■")))).alias("out"))
        ).otherwise(F.struct(F.lit(False).alias("skip"), F.concat(acc["out"], F.array(x)).alias("out")))

    seq = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(seq, init, step, lambda acc: acc["out"])


def boilerplate_filter(text: F.Column, profile: Profile = DEFAULT_PROFILE) -> F.Column:
    """Drop blank, menu, copyright, postcode and phone lines; keep the input
    unchanged when fewer than the minimum characters would remain."""
    whole = "|".join(_quote(w) for w in profile.boilerplate_lines)
    pattern = rf"(?U)^(?:(?:{whole})$|Copyright|〒\d{{3}}-\d{{4}}|\(055\))"
    lines = F.transform(F.split(text, "\n", -1), lambda x: strip_ws(x))
    kept = F.filter(lines, lambda x: (x != F.lit("")) & ~x.rlike(pattern))
    joined = F.array_join(kept, "\n")
    return F.when(F.length(strip_ws(joined)) < profile.boilerplate_min_chars, text).otherwise(joined)


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)


def issue_text(content: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``text``: the clean issue text the capture step stores.

    Each stage is its own column so the index-based heading repair reads a
    materialised array instead of re-running the earlier stages.
    """
    is_html = F.col("selector") == F.lit("p_textarea")
    staged = content.withColumn(
        "_merged", F.when(is_html, merge_fragments(layout_lines(F.col("inner_html"), profile.notice_marker)))
    )
    staged = staged.withColumn("_repaired", repair_split_headings(F.col("_merged")))
    staged = staged.withColumn(
        "_routed", F.when(is_html, F.array_join(F.col("_repaired"), "\n")).otherwise(F.col("content"))
    )
    cleaned = boilerplate_filter(F.col("_routed"), profile)
    text = F.when(F.col("_routed").isNull() | (strip_ws(cleaned) == F.lit("")), F.lit(profile.capture_failure_text)).otherwise(cleaned)
    return staged.withColumn("filtered", cleaned).withColumn("text", text).drop("_merged", "_repaired")


__all__ = [
    "issue_links", "resolve_issue_date", "listing_edition", "main_content", "clean_unicode", "layout_lines",
    "merge_fragments", "repair_split_headings", "boilerplate_filter", "issue_text",
]
