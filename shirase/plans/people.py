"""Who died and who is named: registers, networks and watch lists over all notices.

Functions taking ``(spark, base_dir)`` read ``issue_files`` and ``gazetteer``; the watch list also
reads ``export_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import people as pp
from shirase.operators import publish as pb
from shirase.plans import issues as iq
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import sinks
from shirase.sources.tables import read_table


def mourner_network(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """People named as mourner or relative in several notices, and the notices they connect."""
    return pp.mourner_network(iq.parse_issue_files(spark, base_dir, profile))


def build_death_register(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Everyone who died, once, with the real date of death."""
    return pp.death_register(pp.with_death_day(iq.parse_issue_files(spark, base_dir, profile)))


def build_death_register_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the register, and beside it the notices whose day of death can't be told.

    Names in ``unresolved`` stay as printed.
    """
    notices = iq.parse_issue_files(spark, base_dir, profile)
    died_on = pp.death_day(F.col("death_date"), F.col("issue_date"))
    stored = sinks.kept(notices.withColumn("died_on", died_on))
    sinks.write_table(stored.where("died_on is null").drop("died_on"), f"{out_dir}/unresolved")
    register = pp.death_register(pp.with_death_day(stored))
    sinks.write_table(register, f"{out_dir}/register")
    return sinks.read_back(register, f"{out_dir}/register")


def misprinted_people(spark: SparkSession, base_dir: str, most_edits: int = 2, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """People whom the register holds twice because a notice misprinted their name or reading."""
    return pp.misprinted_people(sinks.kept(build_death_register(spark, base_dir, profile)), most_edits)


def watched_people(spark: SparkSession, base_dir: str, names: DataFrame | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices in which people of a watch list died or are named.

    Without ``names``, the list is everyone whom the exported CSV files hold.
    """
    if names is None:
        names = pb.csv_records(read_table(spark, base_dir, "export_files")).select("name")
    return pp.watched_people(iq.parse_issue_files(spark, base_dir, profile), names)
