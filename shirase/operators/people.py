"""People named in notices: the deceased, their relatives, and who is the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirase.functions.dates import days_around
from shirase.functions.text import fold_digits, remove_ws, strip_ws
from shirase.functions.unicode import nfc
from shirase.operators.components import connected_components
from shirase.sources.issue_files import edition_of
from shirase.sources.sinks import kept, sent_whole_if_small

# What a relative is to the deceased, as it stands before a name.
KIN_WORDS = ("長男", "長女", "次男", "次女", "三男", "三女", "夫", "妻", "父", "母", "兄", "弟", "姉", "妹", "孫", "おい", "めい")
# What may follow a person's name.
AFTER_NAMES = r"さん|氏|（|\z"
# Tasks that the rows of one key are spread over.
SLOTS = 32


def join_spread(rows: DataFrame, facts: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Join ``facts``, which have one row per key, to rows of which very many may share a key.

    Rows are dealt to slots by the column ``by``; a fact is copied only to slots that hold rows of it.
    """
    dealt = rows.withColumn("slot", F.pmod(F.xxhash64(by), F.lit(SLOTS)))
    copies = facts.join(dealt.select(*keys, "slot").distinct(), keys)
    return dealt.join(copies, [*keys, "slot"]).drop("slot")


# ---------------------------------------------------------------- relatives


def person_of(entry: Column, kin_words: tuple[str, ...] = KIN_WORDS) -> Column:
    """The person that an entry of ``relatives`` names, without title, kin word and white space."""
    titled = F.when(F.contains(entry, F.lit("さん")), F.substring_index(entry, "さん", 1)).otherwise(F.regexp_extract(entry, "(?s)^(.*)氏", 1))
    longest_first = "|".join(sorted(kin_words, key=len, reverse=True))
    return F.regexp_replace(remove_ws(titled), f"^(?:{longest_first})", "")


def named_people(notices: DataFrame, kin_words: tuple[str, ...] = KIN_WORDS) -> DataFrame:
    """Each person that a notice names besides the deceased, once: notice, person, family, municipality.

    ``notice`` is its issue_id and seq. ``family`` is the first part of the deceased's reading.
    """
    family = remove_ws(F.substring_index("reading", "・", 1))
    people = F.array_distinct(F.transform("relatives", lambda x: person_of(x, kin_words)))
    return notices.select(
        F.struct("issue_id", "seq").alias("notice"), F.explode(people).alias("person"), family.alias("family"), "municipality"
    ).where("person <> ''")


def mourner_network(notices: DataFrame, kin_words: tuple[str, ...] = KIN_WORDS) -> DataFrame:
    """People named in several notices, and the groups of notices that they connect.

    A person links each notice to the first one that names them, never all notices in pairs, so
    that a very common name costs no more than its rows.
    """
    who = ["person", "family", "municipality"]
    named = kept(named_people(notices, kin_words))
    often = named.groupBy(*who).agg(F.count(F.lit(1)).alias("notices"), F.min("notice").alias("first")).where("notices > 1")
    shared = kept(join_spread(named, often, who, "notice"))
    groups = connected_components(shared.select(F.col("notice").alias("a"), F.col("first").alias("b")))
    grouped = shared.join(groups.withColumnRenamed("node", "notice"), "notice")
    group_id = F.concat("component.issue_id", F.lit("#"), F.col("component.seq").cast("string"))
    return grouped.select("notice.issue_id", "notice.seq", *who, "notices", group_id.alias("group_id"))


# ---------------------------------------------------------------- the deceased


def death_day(death_date: Column, issue_date: Column) -> Column:
    """The last date up to the issue that a printed day of death (``10月31日``, ``3日``) can mean.

    NULL for other texts, for days that don't exist and without an issue date.
    """
    text = fold_digits(remove_ws(death_date))
    whole = "^(?:([0-9]{1,2})月)?([0-9]{1,2})日$"
    month, day = (F.regexp_extract(text, whole, i).try_cast("int") for i in (1, 2))
    return F.array_max(F.filter(days_around(month, day, issue_date), lambda d: d <= issue_date))


def with_death_day(notices: DataFrame) -> DataFrame:
    """Notices with died_on, and name and reading as they are compared."""
    return notices.withColumns({
        "died_on": death_day(F.col("death_date"), F.col("issue_date")),
        "name": nfc(remove_ws("name")),
        "reading": nfc(remove_ws("reading")),
    })


def death_register(resolved: DataFrame) -> DataFrame:
    """One row per person from notices with a day of death, however often and wherever printed."""
    latest = F.max_by(F.struct("age", "municipality"), F.struct("issue_date", "issue_id", "seq"))
    people = resolved.where("died_on is not null").groupBy("name", "reading", "died_on").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("notices"),
        F.array_sort(F.collect_set(edition_of(F.col("issue_id")))).alias("editions"),
        F.min("issue_date").alias("first_published"),
    )
    return people.select("name", "reading", "died_on", "latest.age", "latest.municipality", "notices", "editions", "first_published")


def _without_one(text: str) -> Column:
    """The text, and what is left of it without any one of its characters."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(text), F.transform(places, cut)))


def misprint_keys(name: str, reading: str) -> Column:
    """Keys of which two people within two edits share one.

    They have the same name, or readings that are equal once each has lost at most one character.
    Readings are longer than names, so that fewer people share such a key by chance than would
    share a name but for one character.
    """
    key = lambda of, x: F.struct(F.lit(of).alias("of"), x.alias("text"))
    return F.concat(F.array(key("name", F.col(name))), F.transform(_without_one(reading), lambda x: key("reading", x)))


def misprinted_people(register: DataFrame, most_edits: int = 2) -> DataFrame:
    """Pairs of people who died on one day and whose names and readings differ by few characters.

    Only people who share one of misprint_keys() are compared. ``most_edits`` is at most 2.
    """
    if not 0 <= most_edits <= 2:
        raise ValueError("most_edits must be 0, 1 or 2")
    fields = ["name", "reading", "age"]
    keyed = register.select("died_on", *fields, F.explode(misprint_keys("name", "reading")).alias("key"))
    # A number is shorter than the key's text. Whom it brings together by chance are told apart by their edits.
    people = keyed.withColumn("key", F.xxhash64("key"))
    # Both sides have the same columns in the same order, all under new names: so Spark shuffles them once.
    one, other = (people.select("died_on", *(F.col(x).alias(f"{side}_{x}") for x in fields), "key") for side in ("one", "other"))
    met = one.join(other, ["died_on", "key"]).where("struct(one_name, one_reading) < struct(other_name, other_reading)")
    edits = F.levenshtein("one_name", "other_name") + F.levenshtein("one_reading", "other_reading")
    found = met.withColumn("edits", edits).where(F.col("edits") <= most_edits).withColumnsRenamed({f"one_{x}": x for x in fields})
    return found.select("died_on", "name", "reading", "other_name", "other_reading", "edits", "age", "other_age").distinct()


# ---------------------------------------------------------------- watch lists


def watched_people(notices: DataFrame, names: DataFrame) -> DataFrame:
    """Notices of listed people, or that name them: issue_id, seq, person, issue_date and died.

    names: one column of full names. A name counts in a text where a title, a reading or the end
    follows it. There it ends a piece of the text, and all endings that are as long as some listed
    name are looked up in the list by equality: one pass over a text, however long the list.
    """
    listed = kept(names.select(strip_ws(F.col(names.columns[0])).alias("person")).where("person <> ''").distinct())
    lengths = [x.n for x in listed.select(F.length("person").alias("n")).distinct().collect()]
    longest = max(lengths, default=1)
    texts = F.array_distinct(F.concat(F.array("occupation", "chief_mourner"), F.coalesce("relatives", F.array().cast("array<string>"))))
    # What follows is looked at first, as it is quickly ruled out at most places.
    before = rf"(?s)(?={AFTER_NAMES})(?<=(\A.{{0,{longest}}}|.{{{longest}}}))"
    pieces = F.flatten(F.transform(texts, lambda x: F.regexp_extract_all(x, F.lit(before), 1)))
    pieces = F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))
    # As rows of their own, pieces are cut up in generated code. The first row is the notice's name, which counts whole.
    rows = notices.select("issue_id", "seq", "issue_date", F.posexplode_outer(F.concat(F.array("name"), pieces)).alias("pos", "text"))
    endings = F.array(*(F.when(F.length("text") >= n, F.substring("text", -n, n)) for n in lengths)).cast("array<string>")
    died = F.col("pos") == 0
    people = F.explode(F.when(died, F.array("text")).otherwise(endings)).alias("person")
    found = rows.select("issue_id", "seq", "issue_date", died.alias("died"), people).join(sent_whole_if_small(listed), "person", "left_semi")
    return found.groupBy("issue_id", "seq", "person").agg(F.max("issue_date").alias("issue_date"), F.max("died").alias("died"))
