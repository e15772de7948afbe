"""Corrections between two captures of one invented issue."""

import datetime as dt
import os

from shirase.plans.corrections import corrections
from shirase.sources.tables import read_table

HEADER = "日付: 2025-08-04\n" + "=" * 50 + "\n\n■ 甲 府 ■\n"
A1 = "試験一さん（しけん・いち） 見本１。３日。９０歳。告別式５日正午。"
A2 = "試験一さん（しけん・いち） 見本１。３日。９０歳。告別式６日正午。"
B = "試験二さん（しけん・に） 見本２。３日。８０歳。"
C = "試験三さん（しけん・さん） 見本３。３日。７０歳。"


def test_added_removed_changed(spark, data_root):
    gaz = read_table(spark, os.path.join(data_root, "sf0.001"), "gazetteer")
    path = "inbox/e900/2025/08/notices_20250804.txt"
    files = spark.createDataFrame([
        (path, dt.datetime(2025, 8, 4, 6), HEADER + A1 + "\n" + B),
        (path, dt.datetime(2025, 8, 4, 18), HEADER + A2 + "\n" + C),
        (path, dt.datetime(2025, 8, 4, 18), HEADER + A2 + "\n" + C),
        ("inbox/e900/2025/08/notices_20250805.txt", dt.datetime(2025, 8, 5, 6), HEADER + B),
    ], "path string, landed_at timestamp_ntz, text string")
    got = {(r["name"], r["change"], tuple(r["fields"])) for r in corrections(files, gaz).collect()}
    assert got == {("試験一", "changed", ("funeral",)), ("試験二", "removed", ()), ("試験三", "added", ())}
