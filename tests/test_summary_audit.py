"""Summary versions and the audit of stored summaries. All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from bugsift.operators.summary_audit import audit_summaries, summary_versions

START = dt.datetime(2026, 3, 1)
URL = "https://issues.tracker.invalid/browse/"


def test_versions_match_a_plain_scan(spark):
    """One address holds most fetches; texts go on, return and vanish across hours."""
    rng = random.Random(7)
    rows = [(rng.choice(["a", "a", "a", "b"]), START + dt.timedelta(minutes=rng.randrange(0, 3000, 7)), i,
             rng.choice(["x", "x", "x ", None])) for i in range(600)]
    fetches = spark.createDataFrame(rows, "url string, fetched_at timestamp, page_id long, summary string")
    want = []
    for url in "ab":
        own = sorted((r for r in rows if r[0] == url), key=lambda r: r[1:3])
        runs = [(text, list(run)) for text, run in groupby(own, key=lambda r: r[3])]
        starts = [run[0][1] for _, run in runs] + [None]
        want += [(url, i + 1, text, starts[i], starts[i + 1], len(run)) for i, (text, run) in enumerate(runs)]
    assert sorted(map(tuple, summary_versions(fetches).collect()), key=lambda r: r[:2]) == want


def test_each_audit_status(spark):
    pages = [("K-1", 1, "old text"), ("K-1", 2, "new text"), ("K-2", 1, "other"), ("K-3", 1, "other"),
             ("X-9", 1, "not stored")]
    pages = spark.createDataFrame(
        [(i, URL + key, 200, START + dt.timedelta(hours=h), f"<title>[{key}] {text} - ASF</title>")
         for i, (key, h, text) in enumerate(pages)] + [(99, URL + "K-4", 404, START, "<title>gone</title>")],
        "page_id long, url string, status_code int, fetched_at timestamp, html string")
    want = {("K-1", " new text "): "current", ("K-1", "old text"): "outdated", ("K-1", "new tex"): "cut",
            ("K-1", "other"): "misplaced", ("K-2", "old text"): "misplaced", ("K-3", "\t"): "empty",
            ("K-3", None): "empty", ("K-4", "not stored"): "no_page", ("K-2", "not stored"): "different",
            ("K-2", " other"): "current"}
    stored = spark.createDataFrame([*want, ("K-1", "other")], "issue_key string, summary string")
    rows = audit_summaries(stored, pages).collect()
    assert {(r["issue_key"], r["summary"]): r["status"] for r in rows} == want and len(rows) == len(want)
    found = {(r["issue_key"], r["summary"]): (r["copies"], r["found_under"]) for r in rows
             if r["status"] == "misplaced"}
    assert found == {("K-1", "other"): (2, "K-2"), ("K-2", "old text"): (1, "K-1")}
