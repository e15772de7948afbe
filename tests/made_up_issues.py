"""Issue files for the tests. Every name, place and person is made up."""

import datetime as dt
import os

RULE = "=" * 50
LINE = "試験一さん（しけん・いち） 農業。見本１。３日。９０歳。"


def issue_file(edition, day, body, landed=1):
    """An issue file as the capture step lands it, on the given hour."""
    text = f"取得日時: {day} 06:00:00\nタイトル: おくやみ\n日付: {day}\n{RULE}\n\n{body}"
    return f"inbox/{edition}/{day[:4]}/notices_{day}.txt", dt.datetime(2025, 9, 1, landed), text


def write_tables(spark, folder, files):
    spark.createDataFrame(files, "path string, landed_at timestamp_ntz, text string").write.mode("overwrite").parquet(
        os.path.join(folder, "issue_files.parquet")
    )
    gazetteer = [("中央市", "峡 中", True), ("都留市", "郡 内", True)]
    spark.createDataFrame(gazetteer, "municipality string, region string, prefix_known boolean").write.mode("overwrite").parquet(
        os.path.join(folder, "gazetteer.parquet")
    )
    return folder
