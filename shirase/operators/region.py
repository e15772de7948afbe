"""Region and municipality of each notice, defaults, addresses and priority."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirase.functions.text import WS, built_once
from shirase.profile import DEFAULT_PROFILE, Profile


def assign_region(notices: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Region from the gazetteer by municipality mark, falling back to the heading.

    Municipality: the mark when present; else the heading without whitespace
    (a heading naming several municipalities gives ``''``); a blank or bare
    ``甲府`` under the default city's heading becomes the default city.
    """
    g = gazetteer.select(F.col("municipality").alias("_g_muni"), F.col("region").alias("_g_region"))
    # An equi-join: Spark broadcasts the gazetteer when its statistics show it
    # is small (it is a fixed lookup table) and falls back to a shuffle join.
    joined = notices.join(g, F.col("section_city") == F.col("_g_muni"), "left")
    region = F.coalesce(F.col("_g_region"), F.col("section_region"))
    heading_city = F.regexp_replace(F.col("section_region"), rf"(?U){WS}+", "")
    default_city = profile.default_municipality
    city = (
        F.when(F.col("section_city") != F.lit(""), F.col("section_city"))
        .when(F.col("section_region") == F.lit(profile.regionless_heading), F.lit(""))
        .otherwise(heading_city)
    )
    region_names_default = F.lit(True)
    for ch in profile.default_region_chars:
        region_names_default = region_names_default & (F.instr(F.col("section_region"), ch) > 0)
    city = F.when(city.isin("", profile.default_city_bare) & region_names_default, F.lit(default_city)).otherwise(city)
    return joined.withColumns({"region": region, "municipality": city}).drop("_g_muni", "_g_region")


def backfill_blank_region(notices: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Fill blank regions with the default city when the issue shows it applies.

    If any notice of the issue has the default region, blank regions get it
    (and blank municipalities the default city).  Rows blank in both always
    get both defaults.
    """
    w = Window.partitionBy("issue_id")
    has_default = F.max((F.col("region") == F.lit(profile.default_region)).cast("int")).over(w) == 1
    blank_region = F.col("region") == F.lit("")
    region = F.when(has_default & blank_region, F.lit(profile.default_region)).otherwise(F.col("region"))
    muni = F.when(
        has_default & blank_region & (F.col("municipality") == F.lit("")), F.lit(profile.default_municipality)
    ).otherwise(F.col("municipality"))
    df = notices.withColumns({"_region": region, "_muni": muni})
    both_blank = (F.col("_region") == F.lit("")) & (F.col("_muni") == F.lit(""))
    return df.withColumns({
        "region": F.when(both_blank, F.lit(profile.default_region)).otherwise(F.col("_region")),
        "municipality": F.when(both_blank, F.lit(profile.default_municipality)).otherwise(F.col("_muni")),
    }).drop("_region", "_muni")


def qualified_address(address: F.Column, municipality: F.Column, profile: Profile = DEFAULT_PROFILE) -> F.Column:
    """Stored address: prefixed with the municipality only in the default city."""
    city = profile.default_municipality
    return F.when(
        (municipality == F.lit(city)) & (address != F.lit("")) & ~address.startswith(city),
        F.concat(F.lit(city), address),
    ).otherwise(address)


def display_address(address: F.Column, municipality: F.Column) -> F.Column:
    """Address as shown in reports: municipality plus address unless redundant."""
    return F.when(
        (address == F.lit("")) | (municipality == F.lit("")) | address.startswith(municipality), address
    ).otherwise(F.concat(municipality, address))


def qualify_address(notices: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return notices.withColumns({
        "display_address": display_address(F.col("address"), F.col("municipality")),
        "address": qualified_address(F.col("address"), F.col("municipality"), profile),
    })


def priority_of(profile: Profile = DEFAULT_PROFILE) -> F.Column:
    """1 when name, occupation, mourner or a relative names a watch word
    (case-sensitive); 2 in the watched municipality; else 3."""
    hit = F.lit(False)
    for word in profile.watch_words:
        hit = (
            hit
            | (F.instr(F.col("name"), word) > 0)
            | (F.instr(F.col("occupation"), word) > 0)
            | (F.instr(F.col("chief_mourner"), word) > 0)
            | F.exists(F.col("relatives"), lambda r: F.instr(r, word) > 0)
        )
    return (
        F.when(F.coalesce(hit, F.lit(False)), F.lit(1))
        .when(F.col("municipality") == F.lit(profile.watched_municipality), F.lit(2))
        .otherwise(F.lit(3))
    )


def score_priority(notices: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return notices.withColumn("priority", built_once(("priority", profile), lambda: priority_of(profile).cast("int")))


def rank_notices(notices: DataFrame, keys=("issue_id",)) -> DataFrame:
    """rank: 1-based order within the issue by priority, then source order."""
    w = Window.partitionBy(*keys).orderBy("priority", "seq")
    return notices.withColumn("rank", F.row_number().over(w).cast("int"))
