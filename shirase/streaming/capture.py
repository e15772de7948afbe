"""Issue archive kept current as listing and article captures stream in.

Both captures arrive as streams, in any order.  Each micro-batch lands what its
own rows hold: the text of each article's newest capture, the articles' urls, and
the newest link to each url.  Readers take the newest of all batches, so a
late capture or link has its place, and the cost of a batch doesn't grow with
the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import pages as pg
from shirase.plans import pages as pq
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources.tables import SCHEMAS, table_path
from shirase.streaming.incremental import KeyedState, new_state_dir, run_available, stream_path

CAPTURE_SCHEMA = "article_id string, capture_id bigint, fetched_at timestamp_ntz, text string"
URL_SCHEMA = "url string, article_id string"
LINK_SCHEMA = "url string, issue_date date, title string, page_fetched_at timestamp_ntz, page_id bigint, pos int"


def capture_streams(spark: SparkSession, listing_source: str, article_source: str, state_dir: str,
                    profile: Profile = DEFAULT_PROFILE) -> KeyedState:
    state = KeyedState(f"{state_dir}/archive", ["article_id"])
    listing_schema = SCHEMAS["listing_pages"]
    article_schema = SCHEMAS["article_pages"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pages = batch.where(F.col("kind") == F.lit("article")).select(
            F.col("id").alias("capture_id"), "article_id", "url", "fetched_at", "html")
        listings = batch.where(F.col("kind") == F.lit("listing")).select(
            F.col("id").alias("page_id"), "url", "fetched_at", "html")
        content = pg.main_content(pq.newest_captures(pages), profile, ("article_id", "capture_id", "fetched_at"))
        state.land(pg.issue_text(content, profile).select("article_id", "capture_id", "fetched_at", "text"), batch_id, "captures")
        state.land(pages.select("url", "article_id").distinct(), batch_id, "urls")
        state.land(pq.newest_links(pq.dated_links(listings, profile), "url"), batch_id, "links")
        batch.unpersist()

    listing = spark.readStream.schema(listing_schema).option("recursiveFileLookup", "true").parquet(listing_source).select(
        F.lit("listing").alias("kind"), F.col("page_id").alias("id"), F.lit(None).cast("string").alias("article_id"),
        "url", "fetched_at", "html")
    article = spark.readStream.schema(article_schema).option("recursiveFileLookup", "true").parquet(article_source).select(
        F.lit("article").alias("kind"), F.col("capture_id").alias("id"), "article_id", "url", "fetched_at", "html")
    run_available(listing.unionByName(article), handle, f"{state_dir}/checkpoint")
    return state


def current_archive(spark: SparkSession, state: KeyedState) -> DataFrame:
    """One dated issue text per article that a listing link reaches."""
    newest = F.max_by(F.struct("fetched_at", "text"), F.struct("fetched_at", "capture_id"))
    captures = state.landed(spark, CAPTURE_SCHEMA, "captures").groupBy("article_id").agg(newest.alias("c"))
    links = pq.article_links(state.landed(spark, LINK_SCHEMA, "links"), state.landed(spark, URL_SCHEMA, "urls"))
    return captures.join(links, "article_id").select("article_id", "issue_date", "title", "c.fetched_at", "c.text")


def capture_archive_stream(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Issue archive maintained by streaming listing and article captures."""
    state_dir = new_state_dir(spark, "capture_archive_stream")
    state = capture_streams(
        spark, stream_path(table_path(base_dir, "listing_pages")), stream_path(table_path(base_dir, "article_pages")),
        state_dir, profile,
    )
    return current_archive(spark, state)
