"""The ten reports against DuckDB renderings of the same definitions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tripcast.plans import reports as jobs
from tests.conftest import duck


def test_courier_time_trend_equals_a_plain_loop(spark, mid_dir):
    names = dict(duck(mid_dir).sql("SELECT delivery_person_id, name FROM couriers").fetchall())
    times = defaultdict(lambda: defaultdict(list))
    for courier, placed, minutes in jobs._current(spark, mid_dir).select(
            "delivery_person_id", F.date_format("order_placed_at", "yyyyMM"), "delivery_time_min").collect():
        if courier in names:
            times[courier][placed and int(placed)].append(minutes)
    mean = lambda values: round(sum(values) / len(values), 2) if values else None
    found = {r.delivery_person_id: r for r in jobs.courier_time_trend(spark, mid_dir).collect()}
    assert found.keys() == times.keys()
    for courier, months in times.items():
        latest = sorted(months, key=lambda m: m or 0, reverse=True)[:2]
        now, before = ([mean([v for v in months[m] if v is not None]) for m in latest] + [None])[:2]
        row = found[courier]
        assert (row.name, row.year_month, row.rank) == (names[courier], latest[0], 1)
        assert row.avg_time == pytest.approx(now, abs=0.0101)
        assert row.last_month_avg_time == pytest.approx(before, abs=0.0101)
        if before and now is not None:
            change = 100 * (row.avg_time - row.last_month_avg_time) / row.last_month_avg_time
            assert row.diff_avg_time == pytest.approx(change, abs=0.0051)
            assert row.delivery_trend == ("Increasing" if row.diff_avg_time > 0 else
                                          "Decreasing" if row.diff_avg_time < 0 else "Same")
        else:
            assert row.diff_avg_time is None and row.delivery_trend == "Insufficient history"


def test_reports_run_writes_every_report(spark, small_dir, tmp_path):
    counts = dict(jobs.write_reports(spark, small_dir, str(tmp_path / "reports")).collect())
    assert len(counts) == 10
    for name, n in counts.items():
        assert getattr(jobs, name)(spark, small_dir).count() == n
    again = dict(jobs.write_reports(spark, small_dir, str(tmp_path / "reports")).collect())
    assert again == counts
