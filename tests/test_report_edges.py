"""Reports on small made-up tables that hit their boundary cases, and plan shape checks."""

import datetime as dt

import pytest
from tripcast.sources.schemas import COURIERS

T = dt.datetime


def _delivery(i, courier, placed, time, area="A", dist=2.0, rating=4.0, updated=None):
    return (f"D{i}", courier, "R-area", area, placed, time, dist, rating, "Low", "Clear",
            updated or placed + dt.timedelta(hours=1))


@pytest.fixture
def couriers(spark):
    # Made-up couriers: two share a name; one is inactive; one has no deliveries.
    rows = [(1, "Sam", "N", dt.date(2026, 1, 31), True), (2, "Sam", "N", dt.date(2025, 6, 1), True),
            (3, "Ina", None, dt.date(2026, 2, 1), False), (4, "Ola", "S", dt.date(2024, 1, 1), True)]
    return spark.createDataFrame(rows, COURIERS)


def test_reports_have_no_python_and_partitioned_windows(spark, mid_dir):
    from tripcast.plans import reports as jobs
    for name in ["courier_time_trend", "courier_dashboard", "monthly_summary", "top_revenue_area"]:
        plan = getattr(jobs, name)(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "[delivery_id" in line or "[delivery_person_id" in line, line
