"""Reading a landing folder of issue text files.  File contents are made up."""

import os
import tempfile

from shirase.plans import issues as iq
from shirase.sources.inbox import read_inbox
from shirase.sources.tables import read_table

TEXT = "日付: 2025-08-04\n" + "=" * 50 + "\n\n■ 甲 府 ■\n試験一さん（しけん・いち） 見本１。３日。９０歳。\n"


def test_inbox_files_become_issue_rows(spark, data_root):
    root = tempfile.mkdtemp(prefix="shirase-inbox-")
    for rel in ["inbox/e900/2025/08/notices_20250804.txt", "inbox/e901/2025/08/notices_20250804.txt"]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", encoding="utf-8") as f:
            f.write(TEXT)
    with open(os.path.join(root, "inbox", "README.md"), "w", encoding="utf-8") as f:
        f.write("not an issue")
    files = read_inbox(spark, root)
    rows = {r["path"]: r for r in files.collect()}
    assert set(rows) == {"inbox/e900/2025/08/notices_20250804.txt", "inbox/e901/2025/08/notices_20250804.txt"}
    assert all(r["text"] == TEXT and r["landed_at"] is not None for r in rows.values())
    gaz = read_table(spark, os.path.join(data_root, "sf0.001"), "gazetteer")
    notices = iq.parse_issue_table(files, gaz).collect()
    assert sorted(r["issue_id"].split("/")[1] for r in notices) == ["e900", "e901"]


def test_inbox_stream_reads_whole_files(spark):
    from shirase.sources.inbox import stream_inbox
    from shirase.streaming.incremental import new_state_dir, run_available

    root = tempfile.mkdtemp(prefix="shirase-inbox-")
    os.makedirs(os.path.join(root, "inbox", "e900"), exist_ok=True)
    with open(os.path.join(root, "inbox", "e900", "notices_20250804.txt"), "w", encoding="utf-8") as f:
        f.write(TEXT)
    seen = []
    run_available(stream_inbox(spark, root), lambda b, i: seen.extend(b.collect()),
                  new_state_dir(spark, "test_inbox") + "/checkpoint")
    assert [(r["path"], r["text"]) for r in seen] == [("inbox/e900/notices_20250804.txt", TEXT)]


def test_inbox_ingest_parses_landed_files(spark, data_root):
    from shirase.streaming import issues as si
    from shirase.streaming.incremental import new_state_dir

    root = tempfile.mkdtemp(prefix="shirase-inbox-")
    os.makedirs(os.path.join(root, "inbox", "e900"), exist_ok=True)
    with open(os.path.join(root, "inbox", "e900", "notices_20250804.txt"), "w", encoding="utf-8") as f:
        f.write(TEXT)
    gaz = read_table(spark, os.path.join(data_root, "sf0.001"), "gazetteer")
    state = si.ingest_inbox(spark, root, gaz, new_state_dir(spark, "test_inbox_ingest"))
    rows = si.current_notices(spark, state).collect()
    assert [(r["issue_id"], r["name"], r["municipality"]) for r in rows] == [
        ("inbox/e900/notices_20250804.txt", "試験一", "甲府市")]


def test_exports_folder_reads_back_written_csv(spark, data_root):
    from shirase.operators import publish as pb
    from shirase.plans import exports
    from shirase.sources.inbox import read_exports

    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="shirase-out-")
    exports.write_notice_csv_job(spark, base, out)
    files = read_exports(spark, out, pattern="*.txt", kind="csv")
    assert files.where("kind <> 'csv'").count() == 0
    back = pb.csv_records(files).count()
    assert back == iq.parse_issue_files(spark, base).where("issue_date is not null").count()
