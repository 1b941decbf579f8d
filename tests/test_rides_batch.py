"""Batch ride jobs against their reference SQL at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from tierflow.functions.rides import RIDE_COLUMNS
from tierflow.operators import landing, rides
from tierflow.plans import pipelines as pipes
from tierflow.plans import rides as jobs
from tierflow.plans import rides_sql as sql
from tierflow.sources.tables import ride_landing_lines

CASES = [
    (jobs.rides_bronze_to_silver, sql.RIDES_SILVER_SQL),
    (jobs.rides_daily_summary, sql.RIDES_DAILY_SUMMARY_SQL),
    (jobs.rides_dedup_daily_summary, sql.RIDES_DEDUP_DAILY_SUMMARY_SQL),
    (jobs.ride_label_vocabulary, sql.RIDE_LABEL_VOCABULARY_SQL),
    (jobs.rides_route_summary, sql.RIDES_ROUTE_SUMMARY_SQL),
    (jobs.rides_top_routes, sql.RIDES_TOP_ROUTES_SQL),
    (jobs.rides_duration_daily, sql.RIDES_DURATION_DAILY_SQL),
    (jobs.rides_overnight, sql.RIDES_OVERNIGHT_SQL),
    (jobs.rides_weekday_category, sql.RIDES_WEEKDAY_CATEGORY_SQL),
    (jobs.rides_monthly_rollup, sql.RIDES_MONTHLY_ROLLUP_SQL),
    (jobs.rides_duplicate_report, sql.RIDES_DUPLICATE_REPORT_SQL),
    (jobs.rides_start_place_daily, sql.RIDES_START_PLACE_DAILY_SQL),
    (jobs.rides_running_totals, sql.RIDES_RUNNING_TOTALS_SQL),
    (jobs.rides_longest_per_day, sql.RIDES_LONGEST_PER_DAY_SQL),
    (jobs.rides_hourly_profile, sql.RIDES_HOURLY_PROFILE_SQL),
    (jobs.rides_distance_outliers, sql.RIDES_DISTANCE_OUTLIERS_SQL),
    (jobs.rides_purpose_share, sql.RIDES_PURPOSE_SHARE_SQL),
    (jobs.ride_file_header_check, sql.RIDE_FILE_HEADER_CHECK_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)


def test_place_components_match_transitive_closure(spark, sf001):
    assert_same_rows(jobs.rides_place_components(spark, sf001), sf001, sql.RIDES_PLACE_COMPONENTS_SQL)


def test_place_components_on_a_chain(spark):
    # Made-up places: a chain a-b-c-d plus an isolated place and a self-loop.
    rows = [("A", "b"), ("b ", "C"), ("c", "d"), ("e", None), ("f", "f")]
    silver = spark.createDataFrame(
        [(None, None, None, None, s, e, None) for s, e in rows],
        "DATA_INICIO string, DATA_FIM string, DISTANCIA double, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, PROPOSITO string",
    )
    got = {r.place: (r.component, r.component_size) for r in rides.place_components(silver).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1), "f": ("f", 1)}


LANDED_CASES = [
    (jobs.ride_file_audit, sql.RIDE_FILE_AUDIT_SQL),
    (jobs.rides_late_files, sql.RIDES_LATE_FILES_SQL),
    (pipes.rides_gold_upsert_days, sql.RIDES_GOLD_UPSERT_DAYS_SQL),
]


@pytest.mark.parametrize("job,statement", LANDED_CASES, ids=[c[0].__name__ for c in LANDED_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_landed_file_jobs_match_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)


def test_line_reader_matches_reference_split(spark, sf001):
    records = landing.lines_to_records(ride_landing_lines(spark, sf001)).select(*RIDE_COLUMNS, "source_file")
    assert_same_rows(records, sf001, sql.RIDES_LANDED_RECORDS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_bronze_file_summary_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.rides_bronze_file_summary(spark, data_dir), data_dir, sql.RIDES_BRONZE_FILE_SUMMARY_SQL)


# A made-up seven-ride file: one- and two-digit hours, both spellings of the
# labels, a ride over midnight, a day without declared purpose, a rounding tie
# (mean 1.005), an end before its start, a decimal comma and an impossible date.
GOLDEN_FILE = [
    "DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;DISTANCIA;PROPOSITO",
    "03-01-2024 7:05;03-01-2024 7:40;Negocio;A;B;5.0;Reuniao",
    "03-01-2024 09:00;03-01-2024 9:20;Negócio;B;C;2.5;Reunião",
    "03-01-2024 23:50;03-02-2024 0:15;Pessoal;C;A;10;Entregas",
    "03-02-2024 8:00;03-02-2024 8:30;Pessoal;A;B;1.00;",
    "03-02-2024 9:00;03-02-2024 8:45;Negocio;B;A;1.01;",
    "03-03-2024 10:00;03-03-2024 10:10;Negocio;A;C;5,1;Entregas",
    "13-45-2024 1:00;03-03-2024 1:30;Negocio;A;B;4;Reuniao",
]


def test_golden_rides_give_the_expected_gold(spark):
    lines = spark.createDataFrame(
        [("golden.csv", i + 1, text) for i, text in enumerate(GOLDEN_FILE)], "file_name string, line_no int, line string"
    )
    records = landing.lines_to_records(lines)
    gold = {tuple(r)[0]: tuple(r)[1:] for r in rides.daily_summary(rides.bronze_to_silver(records)).collect()}
    assert gold == {
        "2024-03-01": (3, 2, 1, 10.0, 2.5, 5.83, 2, 1),
        "2024-03-02": (2, 1, 1, 1.01, 1.0, 1.01, 0, 0),
        "2024-03-03": (1, 1, 0, None, None, None, 0, 1),
        None: (1, 1, 0, 4.0, 4.0, 4.0, 1, 0),
    }


def test_mean_distance_is_exact_for_large_distances(spark):
    rows = [("2024-03-01", None, d, None) for d in (1e18, 3.0, -1e18, 1.0, 0.0)]
    silver = spark.createDataFrame(rows, "DATA_INICIO string, CATEGORIA string, DISTANCIA double, PROPOSITO string")
    assert rides.daily_summary(silver).first().VL_AVG_DIST == 0.8
