"""Mourner networks, the death register, misprints and watch lists; all people are made up."""

import datetime as dt
import os
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from made_up_issues import LINE, issue_file, write_tables
from shirase.operators import people as pp
from shirase.plans import people
from shirase.plans.issues import NOTICE_SCHEMA

DAY = dt.date(2016, 11, 4)


def notices(spark, rows):
    """Notices from dictionaries; fields left out are empty."""
    names = [x.split()[0] for x in NOTICE_SCHEMA.split(", ")]
    blank = {"issue_id": "inbox/e1/a", "issue_date": DAY, "seq": 0, "age": None, "relatives": [], "priority": 3, "rank": 1}
    return spark.createDataFrame([tuple(({**dict.fromkeys(names, ""), **blank, **x})[n] for n in names) for x in rows], NOTICE_SCHEMA)


@pytest.mark.parametrize("entry, person", [
    ("長男見本一郎（いちろう）さん", "見本一郎（いちろう）"),
    ("見本さんの父さん", "見本"),
    ("見本氏の会の例示氏", "見本氏の会の例示"),
    ("妻 花 子さん", "花子"),
    ("妻父さん", "父"),
    ("おいさん", ""),
    ("見本", ""),
])
def test_person_of_an_entry(spark, entry, person):
    assert spark.createDataFrame([(entry,)], "x string").select(pp.person_of(F.col("x"))).first()[0] == person


def network(rows):
    """The network by joining groups until nothing changes."""
    kin = "|".join(sorted(pp.KIN_WORDS, key=len, reverse=True))
    named = {}
    for r in rows:
        for x in r["relatives"]:
            who = re.sub(rf"^(?:{kin})", "", re.sub(r"\s", "", x.split("さん")[0]))
            if who:
                named.setdefault((who, r["reading"].split("・")[0], r["municipality"]), set()).add((r["issue_id"], r["seq"]))
    groups = {}
    for who in (x for x in named.values() if len(x) > 1):
        merged = set(who).union(*(groups.get(n, set()) for n in who))
        groups.update(dict.fromkeys(merged, merged))
    return sorted((*n, *who, len(ns), "{}#{}".format(*min(groups[n]))) for who, ns in named.items() if len(ns) > 1 for n in ns)


def test_network_of_a_long_chain_and_a_common_name(spark):
    rng = random.Random(3)
    row = lambda i, people, family="みほん・いち": {"issue_id": f"inbox/e1/{i // 12}", "seq": i % 12, "reading": family, "municipality": "甲府市", "relatives": people}
    rows = [row(i, [f"長男{i}さん", f"妻{i + 1}さん", f"{i + 1} さん"]) for i in range(70)]  # each shares a person with the next
    rows += [row(i, ["長男太郎さん"], "れいじ") for i in range(100, 500)]  # one very common name
    rows += [row(i, [f"{rng.randrange(40)}さん"], "かり・や") for i in range(500, 540)]
    rows += [row(600, []), row(601, ["夫さん"]), row(602, ["妻さん"])]
    found = pp.mourner_network(notices(spark, rows)).collect()
    assert sorted(map(tuple, found)) == network(rows)
    assert len({x.group_id for x in found if x.family == "みほん"}) == 1


@pytest.mark.parametrize("text, issued, day", [
    ("１０月３１日", DAY, dt.date(2016, 10, 31)),
    ("４日", DAY, DAY),
    ("５ 日", DAY, dt.date(2016, 10, 5)),
    ("３１日", dt.date(2021, 3, 2), dt.date(2021, 1, 31)),
    ("２月２９日", dt.date(2023, 3, 1), dt.date(2020, 2, 29)),
    ("１２月３０日", dt.date(2021, 1, 2), dt.date(2020, 12, 30)),
    ("２月３０日", DAY, None),
    ("１３月１日", DAY, None),
    ("０日", DAY, None),
    ("３日ごろ", DAY, None),
    ("", DAY, None),
    ("３日", None, None),
])
def test_day_of_death(spark, text, issued, day):
    row = spark.createDataFrame([(text, issued)], "text string, issued date").select(pp.death_day(F.col("text"), F.col("issued")))
    assert row.first()[0] == day


def test_register_merges_what_is_printed_again(spark):
    decomposed = unicodedata.normalize("NFD", "がく")
    rows = [
        {"issue_id": "inbox/e2/a", "name": "見本 一", "reading": decomposed, "death_date": "３日", "age": 80, "municipality": "甲府市"},
        {"issue_id": "inbox/e1/b", "issue_date": dt.date(2016, 11, 6), "name": "見本一", "reading": "がく", "death_date": "１１月３日", "municipality": ""},
        {"issue_id": "inbox/e1/b", "issue_date": dt.date(2016, 11, 6), "seq": 1, "name": "見本一", "reading": "がく", "death_date": "４日", "age": 9},
        {"name": "見本一", "reading": "がく", "death_date": "先日"},
    ]
    found = sorted(map(tuple, pp.death_register(pp.with_death_day(notices(spark, rows))).collect()), key=lambda x: x[2])
    assert found == [
        ("見本一", "がく", dt.date(2016, 11, 3), None, "", 2, ["e1", "e2"], DAY),
        ("見本一", "がく", dt.date(2016, 11, 4), 9, "", 1, ["e1"], dt.date(2016, 11, 6)),
    ]


def test_register_job_keeps_every_notice(spark, scratch_dir):
    unclear = LINE.replace("日。", "日ごろ。", 1)
    assert unclear != LINE
    base = write_tables(spark, os.path.join(scratch_dir, "in"), [issue_file("e1", "2025-08-04", LINE), issue_file("e2", "2025-08-05", LINE), issue_file("e3", "2025-08-05", unclear)])
    for _ in range(2):
        register = people.build_death_register_job(spark, base, os.path.join(scratch_dir, "out"))
        assert [(x.notices, x.editions) for x in register.collect()] == [(2, ["e1", "e2"])]
        assert spark.read.parquet(os.path.join(scratch_dir, "out", "unresolved")).count() == 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misprints_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("あ𠮷b") for _ in range(rng.randrange(5)))
    people = sorted({(DAY + dt.timedelta(rng.randrange(2)), word(), word()) for _ in range(150)})
    register = spark.createDataFrame([(*x, i) for i, x in enumerate(people)], "died_on date, name string, reading string, age int")
    expected = []
    for i, a in enumerate(people):
        for j, b in enumerate(people[i + 1 :], i + 1):
            edits = edit_distance(a[1], b[1]) + edit_distance(a[2], b[2])
            if a[0] == b[0] and edits <= 2:
                expected.append((a[0], *a[1:], *b[1:], edits, i, j))
    assert expected
    assert sorted(map(tuple, pp.misprinted_people(register).collect())) == expected


def test_misprints_shuffle_the_register_once(spark):
    people = [(DAY, "見本一子", "みほん・いちこ", 80), (DAY, "見本一子", "みほん・いちご", None), (DAY, None, "みほん・いちこ", 1),
              (DAY, "見本一子", None, 2), (None, "見本一子", "みほん・いちこ", 3)]
    register = spark.createDataFrame(people * 2, "died_on date, name string, reading string, age int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = pp.misprinted_people(register)
        assert [tuple(x) for x in found.collect()] == [(DAY, "見本一子", "みほん・いちこ", "見本一子", "みほん・いちご", 1, 80, None)]
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_like_names_with_other_readings_are_not_compared(spark):
    people = [("見本一子", "みほん・いちこ"), ("見本一夫", "みほん・かずお"), ("見本一了", "みほん・いちご")]
    rows = spark.createDataFrame(people, "name string, reading string").select(pp.misprint_keys("name", "reading").alias("keys"))
    first, other, misprint = (set(x.keys) for x in rows.collect())
    assert first & misprint
    assert not first & other


def test_watch_list_is_sent_to_the_notices(spark, capsys):
    listed = spark.createDataFrame([("見本一子",)], "name string")
    pp.watched_people(notices(spark, [{"name": "見本一子"}]), listed).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_watch_list_cuts_up_texts_in_generated_code(spark, capsys):
    listed = spark.createDataFrame([("見本一子",), ("見本一",)], "name string")
    pp.watched_people(notices(spark, [{"name": "見本一子"}]), listed).explain()
    # Spark generates no code for steps that hold lambda functions.
    last = next(x for x in capsys.readouterr().out.splitlines() if "Generate" in x)
    assert "explode(" in last and "lambda" not in last


def test_watch_list_with_missing_fields_and_repeated_notices(spark):
    rows = [
        {"name": "見本一", "occupation": "農業", "chief_mourner": "妻見本花さん", "relatives": None},
        {"name": "見本一", "occupation": "農業", "chief_mourner": "妻見本花さん", "relatives": None},  # the same notice again
        {"seq": 1, "name": None, "occupation": "見本一さんの父", "relatives": ["見本花さん"]},
        {"seq": 2, "name": "見本花", "occupation": None, "chief_mourner": "見本一さん"},
        {"seq": 3, "name": "", "occupation": "", "relatives": []},
    ]
    listed = spark.createDataFrame([("見本一",), ("見本花",)], "name string")
    found = pp.watched_people(notices(spark, rows), listed).select("seq", "person", "died").collect()
    assert sorted(map(tuple, found)) == [(0, "見本一", True), (0, "見本花", False), (1, "見本一", False), (1, "見本花", False), (2, "見本花", True)]


def test_watch_list_equals_a_plain_search(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("見本一氏") for _ in range(rng.randrange(1, n)))
    rows = [
        {"issue_id": "inbox/e1/a", "seq": i, "name": word(4), "occupation": word(9) + rng.choice(("", "さんの父", "氏")),
         "chief_mourner": rng.choice(("", word(6) + "（よみ）さん")), "relatives": [word(5) + rng.choice(("さん", "子さん", "氏と" + word(5) + "さん")) for _ in range(2)]}
        for i in range(80)
    ]
    names = sorted({word(5) for _ in range(40)})
    expected = set()
    for r in rows:
        for name in names:
            said = any(re.search(re.escape(name) + r"(?=さん|氏|（|\Z)", x) for x in (r["occupation"], r["chief_mourner"], *r["relatives"]))
            if said or r["name"] == name:
                expected.add((r["issue_id"], r["seq"], name, DAY, r["name"] == name))
    listed = spark.createDataFrame([(f"　{x} ",) for x in names * 2] + [(" ",), (None,)], "name string")
    found = pp.watched_people(notices(spark, rows), listed).collect()
    assert len(found) == len(expected) and {tuple(x) for x in found} == expected
    assert pp.watched_people(notices(spark, rows), listed.limit(0)).count() == 0
