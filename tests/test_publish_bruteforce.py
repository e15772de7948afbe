"""Export reload, restamped posts, changes and digests against plain Python."""

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from shirase.plans import publish

HEAD = ["地域", "市町村", "氏名", "ふりがな", "住所", "死亡日", "年齢", "職歴・属性", "喪主", "関係者", "通夜", "告別式", "会場"]
NAMES = ["region", "municipality", "name", "reading", "address", "death_date", "age", "occupation", "chief_mourner",
         "relatives", "wake", "funeral", "venue"]
AS_OF = dt.date(2026, 12, 31)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def csv_rows(content):
    text = content[1:] if content.startswith("\ufeff") else content
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not recs:
        return []
    header = [h.strip() for h in recs[0]]
    out = []
    for rec in recs[1:]:
        row = {}
        for h, n in zip(HEAD, NAMES):
            v = rec[header.index(h)] if h in header and header.index(h) < len(rec) else ""
            if n == "age":
                v = int(v.strip()) if re.fullmatch(r"[+-]?[0-9]+", v.strip()) else None
            elif n == "relatives":
                v = [x for x in v.split("、") if x]
            row[n] = v
        out.append(row)
    return out


def post_date(path):
    m = re.search(r"20[0-9]{6}", path.rsplit("/", 1)[-1])
    if m:
        try:
            return dt.datetime.strptime(m.group(0), "%Y%m%d").date()
        except ValueError:
            pass
    return AS_OF


def newest(exports, kind):
    best = {}
    for e in exports:
        if e["kind"] != kind:
            continue
        key = (e["path"].split("/")[1], post_date(e["path"]))
        if key not in best or (e["created_at"], e["path"]) > (best[key]["created_at"], best[key]["path"]):
            best[key] = e
    return best


def restamp(content, edition, d):
    if content.startswith("---"):
        end = content.find("\n---", 3)
        rest = content[end + 4:].lstrip("\n") if end != -1 else content
    else:
        rest = content
    jp = d.strftime("%Y年%m月%d日")
    rest = re.sub(r"^#\s*お悔やみ情報 \([^)]*\)", f"# お悔やみ情報 ({jp})", rest, count=1, flags=re.M)
    front = (f'---\nlayout: post\ntitle: "お悔やみ情報 ({jp})"\ndate: {d:%Y-%m-%d} 00:00:00 +0900\n'
             "categories: [obituary, news]\ntags: [お悔やみ, 訃報, 山梨]\nauthor: \"お悔やみ情報bot\"\n---\n\n")
    return f"_posts/{edition}/{d:%Y-%m-%d}-notice-info.md", front + rest


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_reload_matches_python_csv(spark, data_root, which):
    base = os.path.join(data_root, which)
    expected = {}
    for e in table(base, "export_files"):
        if e["kind"] == "csv":
            for i, row in enumerate(csv_rows(e["content"])):
                expected[(e["file_id"], i)] = row
    got = {(r["file_id"], r["row"]): {n: r[n] for n in NAMES} for r in publish.scan_notice_csv(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_restamped_and_changed_posts_match_python(spark, data_root, which):
    base = os.path.join(data_root, which)
    posts = {}
    for (edition, d), e in newest(table(base, "export_files"), "md").items():
        path, content = restamp(e["content"], edition, d)
        posts[path] = content
    got = {r["path"]: r["content"] for r in publish.restamp_posts(spark, base).collect()}
    assert got == posts
    site = {}
    for c in table(base, "site_commits"):
        if c["path"] not in site or (c["committed_at"], c["commit_id"]) > site[c["path"]][0]:
            site[c["path"]] = ((c["committed_at"], c["commit_id"]), c["content"])
    changes = {p: ("new" if p not in site else "changed") for p, c in posts.items() if p not in site or site[p][1] != c}
    assert {r["path"]: r["change"] for r in publish.changed_posts(spark, base).collect()} == changes


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_digests_match_python(spark, data_root, which):
    base = os.path.join(data_root, which)
    exports = table(base, "export_files")
    csvs = newest(exports, "csv")
    expected = {}
    for c in table(base, "publish_checks"):
        edition = re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/([^?#/]*)", c["url"]).group(1)
        d = c["issue_date"]
        head = [c["url"], "", f"【お悔やみ情報 {d:%Y-%m-%d}】"]
        e = csvs.get((edition, d))
        if e is None:
            msg = "\n".join(head + ["本日の掲載は確認できませんでした。"])
        else:
            rows = csv_rows(e["content"])
            if not rows:
                msg = None
            else:
                ages = [r["age"] for r in rows if r["age"] is not None]
                counts = {}
                for r in rows:
                    if r["municipality"] != "":
                        counts[r["municipality"]] = counts.get(r["municipality"], 0) + 1
                lines = head + ["統計情報", f"- 総人数: {len(rows)}名",
                                f"- 平均年齢: {sum(ages) / len(ages):.1f}歳" if ages else "- 平均年齢: -",
                                f"- 最高年齢: {max(ages)}歳" if ages else "- 最高年齢: -",
                                f"- 最低年齢: {min(ages)}歳" if ages else "- 最低年齢: -", "", "市町村別人数"]
                lines += [f"- {m}: {n}名" for m, n in sorted(counts.items())]
                msg = "\n".join(lines)[:950]
        expected[c["check_id"]] = msg
    got = {r["check_id"]: r["message"] for r in publish.daily_digest(spark, base).collect()}
    assert got == expected
