"""Costs by the team of the day."""

import pytest

from helpers import at, frame
from querylens.plans.chargeback import OverlappingPeriods, monthly_team_chargeback

PERIODS = "user_email string, cost_center string, valid_from timestamp, valid_to timestamp"


def test_costs_stay_with_the_team_of_the_day(spark):
    times = {"a": at(2024, 2, 29, 23), "b": at(2024, 3, 1), "c": at(2024, 3, 20), "d": at(2024, 3, 21)}
    log = frame(spark, "query_log", [{"query_id": q, "create_time": t, "usr": "Ann" if q != "d" else None, "query_state": "FINISHED"} for q, t in times.items()])
    rows = [{"query_id": q, "catalog_name": "c", "schema_name": "s", "table_name": "t", "physical_bytes": 10} for q in "aabbcd"]
    history = spark.createDataFrame([("ann", "Old", None, at(2024, 3, 1)), ("ann", "New", at(2024, 3, 1), at(2024, 3, 20))], PERIODS)
    got = monthly_team_chargeback(log, frame(spark, "table_accesses", rows), history, at(2024, 7, 1))
    assert {(r["month"].month, r["cost_center"]): (r["query_count"], r["bytes_scanned"], r["rows_scanned"], r["bytes_share"]) for r in got.collect()} == {
        (2, "Old"): (1, 20, 0, 1.0), (3, "New"): (1, 20, 0, 0.5), (3, None): (2, 20, 0, 0.5),
    }
    for clash in [(None, None)], [(at(2024, 2, 1), at(2024, 2, 2))], [(at(2024, 3, 19), None)]:
        more = spark.createDataFrame([("ann", "Third", *clash[0])], PERIODS)
        with pytest.raises(OverlappingPeriods):
            monthly_team_chargeback(log, frame(spark, "table_accesses", rows), history.unionAll(more), at(2024, 7, 1))
