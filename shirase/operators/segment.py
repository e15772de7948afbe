"""From an issue body to candidate notice lines with their section context.

The column is a sequence of region headings (``■ 峡 中 ■``), municipality
marks (``◇中央市``) and notices (``名前さん（よみ）…``).  Captured text is
often packed onto one line, headings get split, and a municipality mark can
share its line with the first notice.

Segmentation and heading repair need only one issue at a time and are done
inside the issue's row with array functions, so they cost no shuffle.  The
lines are then exploded; the issue's rows stay in the partition of their
``issue_id`` and the context windows below reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirase.functions.text import KANJI, WS, built_once, collapse_ws, contains_any, lstrip_ws, remove_ws, strip_ws
from shirase.profile import DEFAULT_PROFILE, Profile

def flag_holiday(issues: DataFrame, profile: Profile = DEFAULT_PROFILE, text_col: str = "text") -> DataFrame:
    """Add ``holiday``: the text announces that no column was published."""
    return issues.withColumn("holiday", contains_any(text_col, profile.holiday_keywords))


def segment_body(body: F.Column, marker: str = "さん（") -> F.Column:
    """Split a body, packed or not, into trimmed non-blank lines (array<string>).

    The body is taken as a run of paired headings, single marks and the text between. A single
    ``■`` starts a line, and so does what touches the end of a heading; a heading glued after
    notice text stays on that line. Lines also start at every ``◇``, and after a ``。`` that is
    followed by a kanji, at most 40 characters and the notice marker.
    """
    # White space after a heading belongs to its piece: one that ends in a mark touches what follows.
    pieces = F.regexp_extract_all(body, F.lit(rf"(?U)■{WS}*[^\n■]{{1,20}}?{WS}*■{WS}*|[^■]++|■"), 0)
    placed = F.transform(
        pieces,
        lambda x: F.when(x == "■", "\n■").when(x.rlike(r"^■[^\n■]{0,30}■$"), F.concat(x, F.lit("\n"))).otherwise(x),
    )
    lines = F.split(F.array_join(placed, ""), rf"\n|(?=◇)|(?<=。)(?={KANJI}[^。\n◇]{{0,40}}?{marker})", -1)
    return F.filter(F.transform(lines, lambda x: strip_ws(x)), lambda x: x != F.lit(""))


def repair_headings(lines: F.Column, marker: str = "さん（") -> F.Column:
    """Recognise region headings in an issue's lines, mending split ones.

    Returns array<struct<line, heading>>; ``heading`` is NULL for lines that are none. A line
    with one ``■``, at its start, takes in a next line that is only ``■``. Before a notice that
    starts with ``■``, such a line is a heading as it stands, and the notice loses its mark.
    """
    closed = F.regexp_replace(F.array_join(lines, "\n"), r"(?md)^(■[^■\n]*)\n■$", "$1 ■")
    # Each match is one line, or an open heading and the marked notice after it.
    before_notice = rf"^■(?:(?!{marker})[^■\n])*+\n■[^\n]*?{marker}[^\n]*"
    matches = F.regexp_extract_all(closed, F.lit(rf"(?md){before_notice}|^[^\n]+"), 0)

    def whole(line: F.Column) -> F.Column:
        heading = F.when(line.rlike("^■[^■]*■"), collapse_ws(F.regexp_extract(line, "^■([^■]*)■", 1)))
        return F.struct(line.alias("line"), heading.alias("heading"))

    def rows(match: F.Column) -> F.Column:
        heading = F.substring_index(match, "\n", 1)
        opened = F.struct(heading.alias("line"), collapse_ws(F.substring(heading, 2, 1 << 30)).alias("heading"))
        notice = strip_ws(F.regexp_extract(match, r"\n■([^\n]*)", 1))
        return F.when(F.contains(match, F.lit("\n")), F.array(opened, whole(notice))).otherwise(F.array(whole(match)))

    return F.flatten(F.transform(matches, rows))


def explode_lines(df: DataFrame, array_col: str, keep: list[str]) -> DataFrame:
    """One row per array element with its 0-based ``pos``.

    ``posexplode_outer`` is used on purpose: the inner form makes the
    optimizer infer a ``size(array) > 0`` filter and push it below the
    projection, which would evaluate the whole array expression twice.
    """
    out = df.select(*keep, F.posexplode_outer(array_col).alias("pos", "item"))
    return out.where(F.col("pos").isNotNull())


def issue_lines(issues: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Segmented lines of current non-holiday issues: issue_id, pos, line."""
    seg = issues.where(~F.col("holiday")).select(
        "issue_id", segment_body(F.col("body"), profile.notice_marker).alias("lines")
    )
    return explode_lines(seg, "lines", ["issue_id"]).select("issue_id", "pos", F.col("item").alias("line"))


def repaired_lines(issues: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Lines after heading repair: issue_id, pos, line, heading."""
    m = profile.notice_marker
    seg = issues.where(~F.col("holiday")).select(
        "issue_id", "issue_date", built_once(("segment", m), lambda: segment_body(F.col("body"), m)).alias("lines")
    )
    seg = seg.select("issue_id", "issue_date", built_once(("repair", m), lambda: repair_headings(F.col("lines"), m)).alias("items"))
    return explode_lines(seg, "items", ["issue_id", "issue_date"]).select(
        "issue_id", "issue_date", "pos", F.col("item.line").alias("line"), F.col("item.heading").alias("heading")
    )


def split_inline_municipality(
    lines: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Separate the municipality of a ``◇`` line from a notice on the same line.

    The longest known municipality prefix wins when a notice marker follows;
    else a 市/町/村/区 one or two characters before the first marker splits
    the line; else the whole rest is the municipality.
    """
    marker = profile.notice_marker
    known = gazetteer.where(F.col("prefix_known")).select(F.col("municipality").alias("prefix"))
    rest = strip_ws(F.substring(F.col("line"), 2, 1 << 30))
    with_rest = lines.withColumn("rest", F.when(F.col("line").startswith("◇"), rest))
    # Longest known municipality at the start of ``rest``: the known names are
    # gathered by first character, so that a line meets all that it can start
    # with in one row and no grouping follows (lines of other kinds have a NULL
    # key and match nothing).  Spark broadcasts the names when its statistics
    # show that they are few and shuffles otherwise.
    names = known.groupBy(F.substring("prefix", 1, 1).alias("_k")).agg(F.collect_list(F.struct(F.length("prefix"), "prefix")).alias("_names"))
    keyed = with_rest.withColumn("_k", F.when(F.instr(F.col("rest"), marker) > 0, F.substring("rest", 1, 1)))
    longest = F.array_max(F.filter("_names", lambda x: F.startswith(F.col("rest"), x["prefix"])))
    best = keyed.join(names, "_k", "left").withColumn("known", longest["prefix"])
    r = F.col("rest")
    k = F.col("known")
    after_known = F.substring(r, F.length(k) + 1, 1 << 30)
    known_ok = k.isNotNull() & (F.instr(after_known, marker) > 0)
    idx0 = F.instr(r, marker) - 1
    ch2 = F.when(idx0 >= 2, F.substring(r, idx0 - 1, 1))
    ch3 = F.when(idx0 >= 3, F.substring(r, idx0 - 2, 1))
    cut = F.when(ch2.isin("市", "町", "村", "区"), idx0 - 2).when(ch3.isin("市", "町", "村", "区"), idx0 - 3)
    has_marker = F.instr(r, marker) > 0
    city = (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(known_ok, k)
        .when(has_marker & cut.isNotNull(), strip_ws(F.substring(r, 1, cut + 1)))
        .otherwise(r)
    )
    text = (
        F.when(r.isNull(), F.when(F.col("heading").isNotNull(), F.lit("")).otherwise(F.col("line")))
        .when(known_ok, lstrip_ws(after_known))
        .when(has_marker & cut.isNotNull(), lstrip_ws(F.substring(r, cut + 2, 1 << 30)))
        .otherwise(F.lit(""))
    )
    return best.select(
        "issue_id",
        "issue_date",
        "pos",
        "heading",
        remove_ws(city).alias("city"),
        text.alias("text"),
    )


def carry_section_context(split_lines: DataFrame) -> DataFrame:
    """Give each candidate line the latest region heading and municipality mark.

    A heading resets the municipality, so the municipality is the last
    non-NULL of (``''`` on a heading row, the city on a mark row).  Windows
    are partitioned by ``issue_id``; context never crosses issues.
    """
    w = Window.partitionBy("issue_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    city_or_reset = F.when(F.col("heading").isNotNull(), F.lit("")).otherwise(F.col("city"))
    return (
        split_lines.select(
            "issue_id",
            "issue_date",
            "pos",
            "text",
            F.coalesce(F.last("heading", ignorenulls=True).over(w), F.lit("")).alias("section_region"),
            F.coalesce(F.last(city_or_reset, ignorenulls=True).over(w), F.lit("")).alias("section_city"),
        )
        .where(F.col("text") != F.lit(""))
    )
