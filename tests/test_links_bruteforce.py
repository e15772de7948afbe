"""Listing links and their dates against a plain-Python HTML walk."""

import datetime as dt
import os
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from shirase.plans import pages

FW = str.maketrans("０１２３４５６７８９", "0123456789")


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.found, self.open = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = next((v for k, v in attrs if k == "href"), None)
            self.open = [href, []]

    def handle_endtag(self, tag):
        if tag == "a" and self.open is not None:
            self.found.append((self.open[0], "".join(self.open[1]).strip()))
            self.open = None

    def handle_data(self, data):
        if self.open is not None:
            self.open[1].append(data)


def expected_links(base):
    out = {}
    for page in pq.read_table(os.path.join(base, "listing_pages.parquet")).to_pylist():
        p = Anchors()
        p.feed(page["html"])
        kept = [(h, t) for h, t in p.found if h and t.startswith("おくやみ（") and "日付）" in t]
        asof = page["fetched_at"].date()
        for pos, (href, title) in enumerate(kept):
            import re
            m = re.search(r"（(\d{1,2})月(\d{1,2})日付）", title.translate(FW))
            date = None
            if m and m.group(1).isascii() and m.group(2).isascii():
                month, day = int(m.group(1)), int(m.group(2))
                year = asof.year - 1 if month > asof.month else asof.year
                try:
                    date = dt.date(year, month, day)
                except ValueError:
                    date = None
            out[(page["page_id"], pos)] = (title, href, date)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_links_and_dates_match_python(spark, data_root, which):
    base = os.path.join(data_root, which)
    expected = expected_links(base)
    links = {(r["page_id"], r["pos"]): (r["title"], r["url"]) for r in pages.extract_issue_links(spark, base).collect()}
    dates = {(r["page_id"], r["pos"]): r["issue_date"] for r in pages.resolve_issue_date(spark, base).collect()}
    assert len(expected) > 50
    assert links == {k: v[:2] for k, v in expected.items()}
    assert dates == {k: v[2] for k, v in expected.items()}
