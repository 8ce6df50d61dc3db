"""Typed ingest with quarantine, on JSON Lines files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os

from quarry.plans import quality


def write_json_lines(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for row in rows:
            f.write(json.dumps(row) + "\n")


def review(rid, stars=4.0, date="2020-01-01 10:00:00", text="fine", user="u1", business="b1"):
    return {"review_id": rid, "user_id": user, "business_id": business, "stars": stars, "useful": 1,
            "funny": 0, "cool": 0, "text": text, "date": date}


def test_reviews_ingest_quarantines_and_keeps_latest_copy(spark, out_dir):
    src = os.path.join(out_dir, "in", "reviews.json")
    write_json_lines(src, [
        review("r1", text="first copy"),
        review("r2", stars=6.0),
        review("r3", date="2020-02-30 10:00:00"),
        review(None),
        review("r4", user=None),
        review("r5", date=None, text="  padded\n\nlines  "),
        review("r1", text="second copy"),
        review("r6", stars=None),
    ])
    out, quarantine = os.path.join(out_dir, "typed"), os.path.join(out_dir, "quarantine")
    typed = {r.review_id: r for r in quality.reviews_ingest(spark, src, out, quarantine).collect()}
    assert set(typed) == {"r1", "r5", "r6"}
    assert typed["r1"].text == "second copy"
    assert typed["r1"].date == dt.datetime(2020, 1, 1, 10, 0, 0) and typed["r1"].year == 2020
    assert typed["r5"].text == "  padded\n\nlines  " and typed["r5"].date is None
    reasons = {r.review_id: list(r.reasons) for r in spark.read.parquet(quarantine).collect()}
    assert reasons["r2"] == ["stars_out_of_range"]
    assert reasons["r3"] == ["unreadable_date"]
    assert reasons["r4"] == ["missing_user_id"]
    assert reasons[None] == ["missing_review_id"]
    again = quality.reviews_ingest(spark, src, out, quarantine)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, typed.values()), key=str)


def test_tips_ingest_collapses_repeats_and_rejects_bad_dates(spark, out_dir):
    src = os.path.join(out_dir, "in", "tips.json")
    tip = {"user_id": "u1", "business_id": "b1", "text": "ok", "date": "2019-05-05 08:00:00", "compliment_count": 0}
    rows = [tip, dict(tip), dict(tip, date=""), dict(tip, date="n/a"), dict(tip, date=None), dict(tip, user_id=None),
            dict(tip, date="2019-05-05")]
    write_json_lines(src, rows)
    typed = quality.tips_ingest(spark, src, os.path.join(out_dir, "typed"), os.path.join(out_dir, "q")).collect()
    assert len(typed) == 1 and typed[0].date == dt.datetime(2019, 5, 5, 8, 0, 0) and typed[0].year == 2019
    assert spark.read.parquet(os.path.join(out_dir, "q")).count() == 5


def test_lines_that_do_not_fit_the_schema_keep_their_text(spark, out_dir):
    src = os.path.join(out_dir, "in", "reviews.json")
    write_json_lines(src, [review("r1"), review("r2", stars="five")])
    # A line cut off on purpose.
    cut = '{"review_id": "r3", "user_id": "u1", "busin'
    with open(src, "a") as f:
        f.write(cut + "\n")
    quarantine = os.path.join(out_dir, "quarantine")
    typed = quality.reviews_ingest(spark, src, os.path.join(out_dir, "typed"), quarantine)
    assert [r.review_id for r in typed.collect()] == ["r1"]
    rejected = {r["_corrupt_record"]: r.reasons for r in spark.read.parquet(quarantine).collect()}
    assert set(rejected) == {json.dumps(review("r2", stars="five")), cut}
    assert all("unreadable_record" in reasons for reasons in rejected.values())
