"""Quality counts and input checks against DuckDB on the tables with nulls and repeats."""

import pytest

from tripcast.operators import quality as Q
from tripcast.plans import operations as jobs
from tests.conftest import duck, tables_dir


@pytest.fixture(scope="module")
def odd_dir():
    return tables_dir("odd")


def test_quality_counts(spark, odd_dir):
    got = {(r[0], r[1]): r[2] for r in jobs.data_quality_report(spark, odd_dir).collect()}
    con = duck(odd_dir)

    def one(sql):
        return con.sql(sql).fetchall()[0][0]

    expected = {
        ("deliveries", "exact_repeats"):
            "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) FROM deliveries",
        ("deliveries", "repeated_keys"):
            "SELECT count(*) FROM (SELECT delivery_id FROM (SELECT DISTINCT * FROM deliveries) "
            "GROUP BY 1 HAVING count(*) > 1)",
        ("delivery_times", "exact_repeats"):
            "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_times)) FROM delivery_times",
        ("delivery_times", "null_Distance_km"):
            "SELECT count(*) FROM delivery_times WHERE Distance_km IS NULL OR isnan(Distance_km)",
        ("couriers", "null_region"): "SELECT count(*) FROM couriers WHERE region IS NULL",
        ("deliveries", "implausible_time"):
            "SELECT count(*) FROM deliveries WHERE delivery_time_min <= 0 OR delivery_time_min > 300",
        ("delivery_times", "implausible_distance"):
            "SELECT count(*) FROM delivery_times WHERE Distance_km <= 0 AND NOT isnan(Distance_km)",
        ("food_orders", "orphan_delivery"):
            "SELECT count(*) FROM food_orders o WHERE NOT EXISTS "
            "(SELECT 1 FROM deliveries d WHERE d.delivery_id = o.delivery_id)",
        ("food_orders", "orphan_restaurant"):
            "SELECT count(*) FROM food_orders o WHERE NOT EXISTS "
            "(SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)",
        ("deliveries", "orphan_courier"):
            "SELECT count(*) FROM deliveries o WHERE NOT EXISTS "
            "(SELECT 1 FROM couriers c WHERE c.delivery_person_id = o.delivery_person_id)",
    }
    for key, sql in expected.items():
        assert got[key] == one(sql), key
    assert all(got[(t, "schema_drift")] == 0 for t in ["couriers", "restaurants", "food_orders",
                                                       "deliveries", "delivery_times"])


def test_input_validation_matches_sql(spark, odd_dir):
    got = sorted((r[0], r[1], tuple(r[2])) for r in jobs.model_input_validation(spark, odd_dir).collect())
    want = sorted((r[0], r[1], tuple(r[2])) for r in duck(odd_dir).sql(Q.MODEL_INPUT_VALIDATION_SQL).fetchall())
    assert got == want
