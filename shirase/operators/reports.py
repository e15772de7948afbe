"""Documents built from notices: CSV text, report cells, Markdown tables, posts.

Each document is assembled on the executors from one issue's rows with an
ordered concatenation (``array_sort`` of ``collect_list(struct(rank, text))``);
an issue is a bounded group (one day of one column), and the per-issue
grouping reuses the ``issue_id`` partitioning of the notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirase.functions.text import WS, built_once, form_encode, html_escape
from shirase.profile import DEFAULT_PROFILE, NOTICE_CSV_COLUMNS, Profile
from shirase.sources.issue_files import edition_of

CSV_HEADER = ",".join(h for h, _ in NOTICE_CSV_COLUMNS)
BOM = "\ufeff"
NO_DATA_SENTENCE = "データがありません。"
TABLE_OPEN = '<div class="responsive-table" markdown="1" style="overflow-x: auto; max-width: 100%;">'


def ordered_join(key: F.Column, text: F.Column, sep: str) -> F.Column:
    """Aggregate: ``text`` values joined by ``sep`` in ascending ``key`` order."""
    items = F.array_sort(F.collect_list(F.struct(key.alias("k"), text.alias("t"))))
    return F.array_join(F.transform(items, lambda s: s["t"]), sep)


def csv_field(c: F.Column) -> F.Column:
    """A CSV field: double-quoted with doubled quotes when it holds , " CR or LF."""
    c = F.coalesce(c, F.lit(""))
    return F.when(c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def notice_values(relatives_sep: str = "、") -> list[F.Column]:
    """The 13 exported values of a notice as text, in CSV column order."""
    out = []
    for _, name in NOTICE_CSV_COLUMNS:
        if name == "age":
            out.append(F.coalesce(F.col("age").cast("string"), F.lit("")))
        elif name == "relatives":
            out.append(F.array_join(F.coalesce(F.col("relatives"), F.array().cast("array<string>")), relatives_sep))
        else:
            out.append(F.coalesce(F.col(name), F.lit("")))
    return out


def csv_record(values: list[F.Column]) -> F.Column:
    return F.concat_ws(",", *[csv_field(v) for v in values])


def notice_csv(notices: DataFrame, status: DataFrame) -> DataFrame:
    """One CSV text per dated issue that is ok or a holiday, rows in rank order."""
    per_issue = notices.groupBy("issue_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        ordered_join(F.col("rank"), F.concat(csv_record(notice_values()), F.lit("\n")), "").alias("records"),
    )
    eligible = status.where(F.col("issue_date").isNotNull() & F.col("outcome").isin("ok", "holiday"))
    joined = eligible.join(per_issue, "issue_id", "left")
    return joined.select(
        "issue_id",
        "issue_date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("int").alias("rows"),
        F.concat(F.lit(BOM + CSV_HEADER + "\n"), F.coalesce(F.col("records"), F.lit(""))).alias("csv"),
    )


def report_address(address: F.Column, municipality: F.Column) -> F.Column:
    """Address shown in the compact report, before shortening."""
    return (
        F.when(address == F.lit(""), municipality)
        .when(municipality == F.lit(""), address)
        .when(address.startswith(municipality), address)
        .otherwise(F.concat(municipality, address))
    )


def shorten(c: F.Column, limit: int, keep: int) -> F.Column:
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)


def report_cells(profile: Profile = DEFAULT_PROFILE) -> dict[str, F.Column]:
    """Cell expressions of the compact report over notice columns."""
    return built_once(("report_cells", profile), lambda: _report_cells(profile))


def _report_cells(profile: Profile) -> dict[str, F.Column]:
    addr = shorten(report_address(F.coalesce(F.col("address"), F.lit("")), F.coalesce(F.col("municipality"), F.lit(""))), 15, 15)
    rel = F.coalesce(F.col("relatives"), F.array().cast("array<string>"))
    pieces = F.flatten(F.transform(rel, lambda r: F.split(r, "[、，]", -1)))
    pieces = F.filter(F.transform(pieces, lambda p: F.regexp_replace(p, rf"(?U)^{WS}+|{WS}+$", "")), lambda p: p != F.lit(""))
    return {
        "name_cell": html_escape(F.coalesce(F.col("name"), F.lit(""))),
        "age_cell": F.coalesce(F.col("age").cast("string"), F.lit("")),
        "address_cell": html_escape(addr),
        "map_query": F.when(addr != F.lit(""), form_encode(addr)),
        "relatives_cell": F.array_join(F.transform(pieces, lambda p: html_escape(p)), "<br>"),
        "relatives_red": F.array_join(rel, "、").rlike(profile.report_watch_pattern),
    }


def compact_report_cells(notices: DataFrame, profile: Profile = DEFAULT_PROFILE, keys=("issue_id",)) -> DataFrame:
    """Cells of the four-column compact report: name, age, address and map query, relatives."""
    return notices.select(*keys, "rank", *[c.alias(n) for n, c in report_cells(profile).items()])


def markdown_cell(c: F.Column) -> F.Column:
    v = F.when(c.isNull() | (c == F.lit("")), F.lit("-")).otherwise(F.replace(c, F.lit("|"), F.lit("\\|")))
    return shorten(v, 30, 27)


def full_tables(issues: DataFrame, notices: DataFrame) -> DataFrame:
    """All 13 columns of each current issue's notices as a Markdown table.

    ``issues`` lists every current issue (with or without notices); only its
    ids are read, so that branch shuffles paths, not text."""
    headers = [h for h, _ in NOTICE_CSV_COLUMNS]
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *[markdown_cell(v) for v in notice_values()]), F.lit(" |\n"))
    per_issue = notices.groupBy("issue_id").agg(ordered_join(F.col("rank"), row, "").alias("rows"))
    head = TABLE_OPEN + "\n\n| " + " | ".join(headers) + " |\n|" + "|".join(["---"] * len(headers)) + "|\n"
    joined = issues.select("issue_id").join(per_issue, "issue_id", "left")
    content = F.when(F.col("rows").isNull(), F.lit(NO_DATA_SENTENCE + "\n")).otherwise(
        F.concat(F.lit(head), F.col("rows"), F.lit("\n</div>\n\n"))
    )
    return joined.select("issue_id", content.alias("content"))


def municipality_slices(notices: DataFrame, all_slice: str = "全体", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of each issue's full sheet and per-municipality sheets, in rank order.

    ``keep`` names notice columns carried along, so a writer needs no join
    back to the notices."""
    sheet = F.translate(F.substring(F.col("municipality"), 1, 31), "/\\", "__")
    slices = F.array(
        F.lit(all_slice),
        F.when(F.coalesce(F.col("municipality"), F.lit("")) != F.lit(""), sheet),
    )
    extra = [c for c in keep if c not in ("issue_id", "seq", "rank")]
    exploded = notices.select("issue_id", "seq", "rank", *extra, F.explode_outer(F.array_compact(slices)).alias("slice"))
    w = Window.partitionBy("issue_id", "slice").orderBy("rank")
    return exploded.select("issue_id", "slice", "seq", F.row_number().over(w).cast("int").alias("position"), *extra)


def front_matter(title: F.Column, stamp: F.Column, profile: Profile = DEFAULT_PROFILE) -> F.Column:
    """Post front matter followed by one blank line."""
    return F.concat(
        F.lit("---\nlayout: post\ntitle: \""), title, F.lit("\"\ndate: "), stamp,
        F.lit(f" +0900\ncategories: {profile.post_categories}\ntags: {profile.post_tags}\n"
              f"author: \"{profile.post_author}\"\n---\n\n"),
    )


def jp_date(d: F.Column) -> F.Column:
    return F.date_format(d, "yyyy年MM月dd日")


def post_path(edition: F.Column, d: F.Column, profile: Profile = DEFAULT_PROFILE) -> F.Column:
    return F.concat(F.lit("_posts/"), edition, F.lit("/"), F.date_format(d, "yyyy-MM-dd"), F.lit(f"-{profile.post_slug}.md"))


def placeholder_posts(status: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """A midnight-stamped post for each dated holiday or empty issue."""
    s = status.where(F.col("outcome").isin("holiday", "empty") & F.col("issue_date").isNotNull())
    d = F.col("issue_date")
    holiday = F.col("outcome") == F.lit("holiday")
    title = F.when(holiday, F.concat(F.lit("お悔やみ情報 ("), jp_date(d), F.lit(" 休刊日)"))).otherwise(
        F.concat(F.lit("お悔やみ情報 ("), jp_date(d), F.lit("（掲載なし）)"))
    )
    message = F.when(holiday, F.lit("本日は新聞休刊日のため掲載はありません。")).otherwise(F.lit("本日のお悔やみ情報はありません。"))
    stamp = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    body = F.concat(
        F.lit("# お悔やみ情報 ("), jp_date(d), F.lit(")\n\n> "), message, F.lit("\n\n*自動生成: 休刊日/掲載なし判定*\n")
    )
    return s.select(
        "issue_id",
        post_path(edition_of(F.col("issue_id")), d, profile).alias("path"),
        F.when(holiday, F.lit("holiday")).otherwise(F.lit("nodata")).alias("reason"),
        F.concat(front_matter(title, stamp, profile), body).alias("content"),
    )


REPORT_HEAD = "<table>\n<tr><th>氏名</th><th>年齢</th><th>住所</th><th>関係者</th></tr>\n"


def report_row(name_cell, age_cell, address_cell, map_query, relatives_cell, relatives_red) -> F.Column:
    """One HTML table row of the compact report from its cells."""
    def td(c):
        return F.concat(F.lit("<td>"), c, F.lit("</td>"))

    addr = F.when(map_query.isNull(), address_cell).otherwise(
        F.concat(F.lit('<a href="https://www.google.com/maps/search/?api=1&query='), map_query,
                 F.lit('" target="_blank">'), address_cell, F.lit("</a>"))
    )
    rel = F.when(relatives_red, F.concat(F.lit('<span style="color:red">'), relatives_cell, F.lit("</span>"))).otherwise(
        relatives_cell)
    return F.concat(F.lit("<tr>"), td(name_cell), td(age_cell), td(addr), td(rel), F.lit("</tr>\n"))


def _report_content(d: F.Column, rows: F.Column, profile: Profile) -> F.Column:
    title = F.concat(F.lit("お悔やみ情報 ("), jp_date(d), F.lit(")"))
    stamp = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    return F.concat(front_matter(title, stamp, profile), F.lit("# "), title, F.lit("\n\n" + REPORT_HEAD), rows,
                    F.lit("</table>\n"))


def report_posts(cells: DataFrame, status: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """A compact report post per dated issue with notices, from report cells."""
    row = report_row(*[F.col(c) for c in ("name_cell", "age_cell", "address_cell", "map_query", "relatives_cell",
                                           "relatives_red")])
    tables = cells.groupBy("issue_id").agg(ordered_join(F.col("rank"), row, "").alias("rows"))
    dated = status.where(F.col("issue_date").isNotNull() & (F.col("entries") > 0)).join(tables, "issue_id")
    d = F.col("issue_date")
    return dated.select(
        "issue_id", post_path(edition_of(F.col("issue_id")), d, profile).alias("path"), F.lit("report").alias("reason"),
        _report_content(d, F.col("rows"), profile).alias("content"),
    )


def issue_documents(issues: DataFrame, notices: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per current issue: status, CSV records and report rows, in one pass.

    A single aggregation over the notices yields the entry count, the CSV
    records and the compact report rows, so the notices are computed once
    however many documents are made from them.  ``issues`` needs issue_id,
    issue_date, landed_at and holiday.
    """
    cells = notices.withColumns(report_cells(profile))
    row = report_row(*[F.col(c) for c in ("name_cell", "age_cell", "address_cell", "map_query", "relatives_cell",
                                           "relatives_red")])
    per_issue = cells.groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("_entries"),
        ordered_join(F.col("rank"), F.concat(csv_record(notice_values()), F.lit("\n")), "").alias("records"),
        ordered_join(F.col("rank"), row, "").alias("report_rows"),
    )
    joined = issues.select("issue_id", "issue_date", "landed_at", "holiday").join(per_issue, "issue_id", "left")
    entries = F.coalesce(F.col("_entries"), F.lit(0)).cast("bigint")
    outcome = F.when(F.col("holiday"), F.lit("holiday")).when(entries > 0, F.lit("ok")).otherwise(F.lit("empty"))
    return joined.select("issue_id", "issue_date", "landed_at", entries.alias("entries"), outcome.alias("outcome"),
                         "records", "report_rows")


def csv_from_documents(docs: DataFrame) -> DataFrame:
    """One CSV text per dated issue that is ok or a holiday."""
    eligible = docs.where(F.col("issue_date").isNotNull() & F.col("outcome").isin("ok", "holiday"))
    return eligible.select(
        "issue_id", "issue_date", F.col("entries").cast("int").alias("rows"),
        F.concat(F.lit(BOM + CSV_HEADER + "\n"), F.coalesce(F.col("records"), F.lit(""))).alias("csv"),
    )


def reports_from_documents(docs: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """A compact report post per dated issue with notices."""
    dated = docs.where(F.col("issue_date").isNotNull() & (F.col("entries") > 0))
    d = F.col("issue_date")
    return dated.select(
        "issue_id", post_path(edition_of(F.col("issue_id")), d, profile).alias("path"), F.lit("report").alias("reason"),
        _report_content(d, F.col("report_rows"), profile).alias("content"),
    )
