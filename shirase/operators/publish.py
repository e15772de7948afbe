"""Earlier exports, site posts, publication checks and message payloads.

CSV exports are parsed in the JVM: records are cut with a quote-aware regular
expression (possessive quantifiers, so long quoted fields cannot exhaust the
regex stack), and each record in the same way into its fields, however many.  Choices of "newest"
or "first" rows are partial aggregations (``max_by``/``min_by``), so a key
with many versions collapses on the map side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirase.functions.text import strip_ws
from shirase.operators.reports import front_matter, jp_date, post_path
from shirase.profile import DEFAULT_PROFILE, NOTICE_CSV_COLUMNS, Profile

FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]++)*+'
RECORD = FIELD + r"(?:," + FIELD + r")*+"
# Tasks that the fetches of one check are spread over.
SLOTS = 32


def second_segment(path: F.Column) -> F.Column:
    return F.split(path, "/").getItem(1)


def url_edition(url: F.Column) -> F.Column:
    """Path segment right after the host of a URL."""
    return F.split(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/([^?#]*)", 1), "/").getItem(0)


def csv_fields(record: F.Column) -> F.Column:
    """The fields of a CSV record as an array, quotes undone."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)
    quoted = lambda x: x.startswith('"') & x.endswith('"') & (F.length(x) > 1)
    return F.transform(
        fields, lambda x: F.when(quoted(x), F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(x)
    )


def csv_records(export_files: DataFrame) -> DataFrame:
    """Notice rows of CSV exports: file_id, row, and the 13 notice columns."""
    body = F.regexp_replace(F.col("content"), "^\ufeff", "")
    recs = export_files.where(F.col("kind") == F.lit("csv")).select(
        "file_id", F.filter(F.regexp_extract_all(body, F.lit(RECORD), 0), lambda r: r != F.lit("")).alias("recs")
    )

    with_header = recs.select(
        "file_id", F.transform(csv_fields(F.get("recs", 0)), lambda h: strip_ws(h)).alias("header"),
        F.slice("recs", 2, 1 << 30).alias("data"),
    )
    rows = with_header.select("file_id", "header", F.posexplode_outer("data").alias("row", "rec")).where(
        F.col("row").isNotNull()
    )
    rows = rows.withColumn("vals", csv_fields(F.col("rec")))
    out = [F.col("file_id"), F.col("row").cast("int").alias("row")]
    for header, name in NOTICE_CSV_COLUMNS:
        idx = F.array_position(F.col("header"), header)
        val = F.coalesce(F.when(idx > 0, F.get(F.col("vals"), (idx - 1).cast("int"))), F.lit(""))
        if name == "age":
            v = strip_ws(val)
            val = F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))
        elif name == "relatives":
            val = F.filter(F.split(val, "、", -1), lambda x: x != F.lit(""))
        out.append(val.alias(name))
    return rows.select(*out)


def post_dates(export_files: DataFrame, explicit: dt.date | None = None, infer: bool = True,
               as_of: dt.date | None = None) -> DataFrame:
    """Add post_date: explicit date, else one inferred from the base name, else as_of."""
    if explicit is not None:
        if not isinstance(explicit, dt.date):
            explicit = dt.date.fromisoformat(str(explicit))
        return export_files.withColumn("post_date", F.lit(explicit).cast("date"))
    fallback = F.lit(as_of).cast("date")
    if not infer:
        return export_files.withColumn("post_date", fallback)
    base = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    digits = F.regexp_extract(base, r"(20[0-9]{6})", 1)
    inferred = F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
    return export_files.withColumn("post_date", F.coalesce(inferred, fallback))


def newest(artifacts: DataFrame, keys=("edition", "kind", "post_date")) -> DataFrame:
    """Newest artifact per group by created_at, ties broken by the greater path."""
    pick = F.max_by(F.struct("file_id", "path"), F.struct("created_at", "path"))
    if keys:
        agg = artifacts.groupBy(*keys).agg(pick.alias("v"))
    else:
        agg = artifacts.agg(pick.alias("v"))
    return agg.select(*keys, F.col("v.file_id").alias("file_id"), F.col("v.path").alias("path"))


# Everything up to the first report heading at a line's start, and that heading.
TO_HEADING = r"(?s)\A((?:.*?\n)??)#(?U:\s*)お悔やみ情報 \([^)]*\)"


def restamp(md: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Dated site posts from report files: input edition, post_date, content."""
    c = F.col("content")
    end = F.locate("\n---", c, 4)
    stripped = F.when(
        c.startswith("---") & (end > 0), F.regexp_replace(F.substring(c, end + 4, 1 << 30), r"^\n+", "")
    ).otherwise(c)
    d = F.col("post_date")
    title = F.concat(F.lit("お悔やみ情報 ("), jp_date(d), F.lit(")"))
    redated = F.regexp_replace(stripped, F.lit(TO_HEADING), F.concat(F.lit("$1# "), title))
    stamp = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    return md.select(
        post_path(F.col("edition"), d, profile).alias("path"),
        "edition",
        d.alias("issue_date"),
        F.concat(front_matter(title, stamp, profile), redated).alias("content"),
    )


def published(site_commits: DataFrame) -> DataFrame:
    """Latest committed content of each path (ties: larger commit_id)."""
    return site_commits.groupBy("path").agg(
        F.max_by("content", F.struct("committed_at", "commit_id")).alias("published")
    )


def changed(posts: DataFrame, site_commits: DataFrame) -> DataFrame:
    """Posts new to the site or differing from the published copy."""
    j = posts.join(published(site_commits), "path", "left")
    change = F.when(F.col("published").isNull(), F.lit("new")).when(
        F.col("published") != F.col("content"), F.lit("changed")
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).drop("published")


def upsert(changed_posts: DataFrame, site_commits: DataFrame) -> DataFrame:
    """One row per path: the changed content when there is one, else the published one."""
    site = published(site_commits).select("path", F.col("published").alias("content"), F.lit("site").alias("source"),
                                          F.lit(1).alias("_p"))
    run = changed_posts.select("path", "content", F.lit("run").alias("source"), F.lit(0).alias("_p"))
    both = site.unionByName(run)
    return both.groupBy("path").agg(F.min_by(F.struct("content", "source"), "_p").alias("v")).select(
        "path", F.col("v.content").alias("content"), F.col("v.source").alias("source")
    )


def fetch_outcomes(checks: DataFrame, fetch_log: DataFrame, wait_seconds: int = 600) -> DataFrame:
    """What each fetch within its check's wait limit showed, without its body.

    A check fetched very often is joined in several slots; a check is copied
    only to slots that hold fetches of it.
    """
    fetches = fetch_log.select("check_id", "fetch_id", "attempt", "fetched_at", "status", "body").withColumn(
        "slot", F.pmod(F.xxhash64("fetch_id"), F.lit(SLOTS)).cast("int")
    )
    awaited = checks.select("check_id", "started_at", "marker", "optional_markers").join(
        fetches.select("check_id", "slot").distinct(), "check_id"
    )
    limit = F.col("started_at") + F.expr(f"INTERVAL {int(wait_seconds)} SECONDS")
    confirms = (F.col("status") == 200) & (F.col("body") != "") & (F.instr("body", F.col("marker")) > 0)
    absent = F.filter("optional_markers", lambda m: m.isNotNull() & (strip_ws(m) != F.lit("")) & (F.instr(F.col("body"), m) == 0))
    return (
        fetches.join(awaited, ["check_id", "slot"])
        .where(F.col("fetched_at").between(F.col("started_at"), limit))
        .withColumn("confirms", F.coalesce(confirms, F.lit(False)))
        .select(
            "check_id", "fetch_id", "fetched_at", "attempt", "status", "confirms",
            F.when(F.col("confirms"), F.coalesce(absent, F.array().cast("array<string>"))).alias("missing_optional"),
        )
    )


def audit_of(checks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Publication outcome of each check from those of its fetches."""
    order = F.when(F.col("fetch_id").isNotNull(), F.struct("fetched_at", "attempt", "fetch_id"))
    found = outcomes.groupBy("check_id").agg(
        F.count("fetch_id").alias("attempts"),
        F.min_by(F.struct("fetch_id", "missing_optional"), F.when(F.col("confirms"), order)).alias("hit"),
        F.max_by("status", order).alias("last_status"),
    )
    return checks.select("check_id").distinct().join(found, "check_id", "left").select(
        "check_id",
        F.col("hit").isNotNull().alias("confirmed"),
        F.col("hit.fetch_id").alias("confirmed_fetch_id"),
        F.coalesce("hit.missing_optional", F.array().cast("array<string>")).alias("missing_optional"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def audit(checks: DataFrame, fetch_log: DataFrame, wait_seconds: int = 600) -> DataFrame:
    """Publication outcome of each check from the attempts within the wait limit."""
    return audit_of(checks, fetch_outcomes(checks, fetch_log, wait_seconds))


def digests(checks: DataFrame, records: DataFrame, newest_csv: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Plain-text statistics message of each check's day from its newest CSV.

    ``newest_csv``: edition, post_date, file_id; ``records``: rows of CSV files.
    """
    chosen = with_csv(checks, newest_csv)
    return digest_messages(chosen, records, profile).select("check_id", "edition", "issue_date", "message")


def with_csv(checks: DataFrame, newest_csv: DataFrame) -> DataFrame:
    """Each check with its edition and the CSV file of its day; NULL where there is none."""
    ch = checks.select("check_id", "url", "issue_date", url_edition(F.col("url")).alias("edition"))
    return ch.join(newest_csv.select("edition", F.col("post_date").alias("issue_date"), "file_id"), ["edition", "issue_date"], "left")


def digest_messages(chosen: DataFrame, records: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``message``, the statistics of ``file_id``, to rows with url, issue_date and file_id."""
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("mean_age"),
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
    )
    muni = (
        records.where(F.col("municipality") != F.lit(""))
        .groupBy("file_id", "municipality")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("file_id")
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("municipality", "c"))),
                    lambda s: F.concat(F.lit("- "), s["municipality"], F.lit(": "), s["c"].cast("string"), F.lit("名")),
                ),
                "\n",
            ).alias("muni_lines")
        )
    )
    j = chosen.join(per_file, "file_id", "left").join(muni, "file_id", "left")
    d = F.date_format("issue_date", "yyyy-MM-dd")
    head = F.concat(F.col("url"), F.lit("\n\n【お悔やみ情報 "), d, F.lit("】\n"))
    mean = F.when(F.col("mean_age").isNull(), F.lit("- 平均年齢: -")).otherwise(
        F.concat(F.lit("- 平均年齢: "), F.format_number("mean_age", 1), F.lit("歳")))
    mx = F.when(F.col("max_age").isNull(), F.lit("- 最高年齢: -")).otherwise(
        F.concat(F.lit("- 最高年齢: "), F.col("max_age").cast("string"), F.lit("歳")))
    mn = F.when(F.col("min_age").isNull(), F.lit("- 最低年齢: -")).otherwise(
        F.concat(F.lit("- 最低年齢: "), F.col("min_age").cast("string"), F.lit("歳")))
    stats = F.concat(
        head, F.lit("統計情報\n- 総人数: "), F.col("n").cast("string"), F.lit("名\n"), mean, F.lit("\n"), mx, F.lit("\n"),
        mn, F.lit("\n\n市町村別人数"),
        F.when(F.coalesce(F.col("muni_lines"), F.lit("")) != F.lit(""), F.concat(F.lit("\n"), F.col("muni_lines"))).otherwise(F.lit("")),
    )
    message = (
        F.when(F.col("file_id").isNull(), F.concat(head, F.lit("本日の掲載は確認できませんでした。")))
        .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(None).cast("string"))
        .otherwise(stats)
    )
    return j.select(*chosen.columns, F.substring(message, 1, profile.digest_max_chars).alias("message"))


def csv_as_of(checks: DataFrame, dated: DataFrame) -> DataFrame:
    """Each check with the CSV file that was its day's newest when the check began.

    Exports and checks of a day go by time in one pass, which carries the newest file along; so
    no check meets all versions of its file.
    """
    version = F.struct("created_at", "path", "file_id")
    files = dated.where(F.col("kind") == "csv").select(
        "edition", F.col("post_date").alias("issue_date"), F.col("created_at").alias("at"), F.lit(0).alias("turn"), version.alias("version")
    )
    asked = checks.select(
        url_edition(F.col("url")).alias("edition"), "issue_date", F.col("started_at").alias("at"), F.lit(1).alias("turn"), "check_id", "url"
    )
    so_far = Window.partitionBy("edition", "issue_date").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = files.unionByName(asked, allowMissingColumns=True).withColumn("newest", F.max("version").over(so_far))
    return seen.where("turn = 1").select("check_id", "url", "edition", "issue_date", F.col("newest.file_id").alias("file_id"))


def lead_names(chosen: DataFrame, records: DataFrame, audit_rows: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Whether each confirmed post shows the first name of its day's CSV file.

    ``chosen``: check_id and file_id.
    """
    first = records.where("row = 0").select("file_id", F.nullif(strip_ws("name"), F.lit("")).alias("lead_name"))
    bodies = fetch_log.select(F.col("fetch_id").alias("confirmed_fetch_id"), "body")
    found = chosen.join(first, "file_id", "left").join(audit_rows.select("check_id", "confirmed", "confirmed_fetch_id"), "check_id")
    shown = found.join(bodies, "confirmed_fetch_id", "left")
    return shown.select("check_id", "confirmed", "lead_name", F.contains("body", "lead_name").alias("lead_shown"))


def site_outages(fetch_log: DataFrame, most_seconds: int = 600) -> DataFrame:
    """When each edition's site was down: runs of moments at which every fetch failed.

    Fetches are first summed up by moment, so that a run counts moments, however many fetches they had. Moments
    more than ``most_seconds`` apart belong to different runs, as nobody looked in between.
    """
    edition = F.coalesce(url_edition(F.col("url")), F.lit(""))
    failed = F.col("status").isNull() | (F.col("status") >= 500)
    moments = fetch_log.groupBy(edition.alias("edition"), "fetched_at").agg(
        F.bool_and(failed).alias("down"), F.count(F.lit(1)).alias("fetches"), F.collect_set("check_id").alias("checks")
    )
    by_time = Window.partitionBy("edition").orderBy("fetched_at")
    near = lambda later, earlier: later <= earlier + F.expr(f"INTERVAL {int(most_seconds)} SECONDS")
    earlier, following = F.lag("fetched_at").over(by_time), F.lead("fetched_at").over(by_time)
    goes_on = F.coalesce(F.lag("down").over(by_time) & near(F.col("fetched_at"), earlier), F.lit(False))
    seen = moments.withColumns({"starts": (~goes_on).cast("int"), "next": F.when(near(following, F.col("fetched_at")), following)})
    runs = seen.withColumn("run", F.sum("starts").over(by_time)).where("down")
    each = runs.select("edition", "run", "fetched_at", "next", "fetches", F.posexplode_outer("checks").alias("nth", "check_id"))
    return each.groupBy("edition", "run").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("fetches"))).alias("failures"),
        F.count_distinct("check_id").alias("checks"),
        F.max_by("next", "fetched_at").alias("recovered_at"),
    ).drop("run")


def recipient_ids(recipients: DataFrame) -> DataFrame:
    """Distinct recipient ids from configured entries, flagged when malformed."""
    e = strip_ws(F.col("entry"))
    e = F.when(e.startswith('"') & e.endswith('"') & (F.length(e) >= 2), F.expr("substring(trim(entry), 2, length(trim(entry)) - 2)")).otherwise(e)
    pieces = F.transform(F.split(e, ",", -1), lambda p: F.regexp_replace(strip_ws(p), r'^"+|"+$', ""))
    ids = recipients.select(F.explode(F.filter(pieces, lambda p: p != F.lit(""))).alias("recipient")).distinct()
    return ids.withColumn("recipient_valid", F.col("recipient").rlike(r"^[UGR][0-9a-fA-F]{32}$"))


def confirmed_digests(digest_rows: DataFrame, audit_rows: DataFrame) -> DataFrame:
    """The non-empty messages of the checks that saw their post."""
    ok = audit_rows.where(F.col("confirmed")).select("check_id")
    return digest_rows.where(F.col("message") != F.lit("")).join(ok, "check_id", "left_semi")


def outbox(digest_rows: DataFrame, audit_rows: DataFrame, recipients: DataFrame) -> DataFrame:
    """One JSON payload per confirmed non-empty digest and recipient.

    Every payload goes to every configured recipient: the result has a row for
    each digest and recipient. ``confirmed_digests`` has one for each digest.
    """
    msgs = confirmed_digests(digest_rows, audit_rows)
    ids = recipient_ids(recipients).withColumn("_all", F.lit(1))
    rows = msgs.withColumn("_all", F.lit(1)).join(ids, "_all").drop("_all")
    payload = F.to_json(
        F.struct(
            F.col("recipient").alias("to"),
            F.array(F.struct(F.lit("text").alias("type"), F.col("message").alias("text"))).alias("messages"),
        )
    )
    return rows.select("check_id", "recipient", "recipient_valid", payload.alias("payload"))
