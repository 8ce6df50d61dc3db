"""Closed days of a review stream, with a restart between any two deliveries and after a failed batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.sources import read_table
from quarry.streaming import deliveries
from tests.oracle import assert_same

SCHEMA = deliveries.DELIVERED


def made_up_deliveries():
    """Six deliveries, most rows from the weeks before, some of them very late, unreadable or repeated."""
    rng = random.Random(3)
    found = []
    for number in range(6):
        due = dt.datetime(2020, 1, 1) + dt.timedelta(days=25 * number)
        dates = [due - dt.timedelta(days=rng.choice([2, 9, 20, 33, 60, 95]), seconds=rng.randrange(86400)) for _ in range(80)]
        rows = [(str(i % 70), str(at), f"{due:%Y-%m-%d}") for i, at in enumerate(dates)]
        found.append(rows + rows[:5] + [("x", None, rows[0][2]), ("y", "2020-02-30 00:00:00", rows[0][2])])
    return found


def expected(batches, allowance=30):
    clock, counted, dropped = dt.datetime.min, {}, {}
    for rows in batches:
        times = [dt.datetime.fromisoformat(date) for _, date, _ in rows if date and date != "2020-02-30 00:00:00"]
        for at in times:
            end = dt.datetime.combine(at.date(), dt.time()) + dt.timedelta(days=1 + allowance)
            into = dropped if end <= clock else counted
            into[at.date()] = into.get(at.date(), 0) + 1
        clock = max([clock, *times])
    days = counted.keys() | dropped.keys()
    closed = [day for day in days if dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1 + allowance) <= clock]
    return sorted((day, counted.get(day, 0), dropped.get(day, 0)) for day in closed)


def test_restart_after_every_delivery(spark, out_dir):
    batches, seen = made_up_deliveries(), {}
    for number, rows in enumerate(batches, 1):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(f"{out_dir}/source")
        # One file a batch, so that deliveries are cut into several batches.
        found = deliveries.closed_days_job(spark, f"{out_dir}/source", f"{out_dir}/log", f"{out_dir}/checkpoint", 1)
        found = sorted(map(tuple, found.collect()))
        assert found == expected(batches[:number])
        # A closed day's count never changes.
        counts = {day: reviews for day, reviews, _ in found}
        assert seen.items() <= counts.items()
        seen = counts


def test_failed_batch_is_taken_up_again(spark, out_dir, monkeypatch):
    batches = made_up_deliveries()
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/source")
    job = lambda: deliveries.closed_days_job(spark, f"{out_dir}/source", f"{out_dir}/log", f"{out_dir}/checkpoint", 1)
    named, calls = deliveries.batch_name, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        return named(*args)

    monkeypatch.setattr(deliveries, "batch_name", stops_once)
    with pytest.raises(Exception, match="stopped"):
        job()
    assert sorted(map(tuple, job().collect())) == expected(batches)


@pytest.mark.parametrize("dataset", ["medium_root", "odd_root"])
def test_all_deliveries_at_once(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    counts = deliveries.delivered_counts(read_table(spark, root, "review_deliveries"))
    assert_same(deliveries.closed_days(counts), deliveries.CLOSED_DAYS_SQL, root)
