"""Layer tables by name in SQL, and the repair of bronze rides with swapped columns."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from tierflow.operators import rides
from tierflow.plans import pipelines, rides_sql, sensors, sensors_sql
from tierflow.streaming import tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [(pipelines.rides_swapped_columns_repair, rides_sql.RIDES_SWAPPED_COLUMNS_REPAIR_SQL), (sensors.sensor_hourly_series, sensors_sql.SENSOR_HOURLY_SERIES_SQL)],
)
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)
