"""Reports and quality checks against the same question asked of DuckDB in SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tripflow.plans import models, quality_checks as qc, trip_reports as tr, trip_tables as tt

CASES = {
    "daily_trip_counts": (tr.daily_trip_counts_job, tr.DAILY_TRIP_COUNTS_SQL),
    "hourly_demand_profile": (tr.hourly_demand_profile_job, tr.HOURLY_DEMAND_PROFILE_SQL),
    "passenger_count_distribution": (tr.passenger_count_distribution_job,
                                     tr.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "payment_mix_by_month": (tr.payment_mix_by_month_job, tr.PAYMENT_MIX_BY_MONTH_SQL),
    "vendor_month_summary": (tr.vendor_month_summary_job, tr.VENDOR_MONTH_SUMMARY_SQL),
    "revenue_by_borough_month": (tr.revenue_by_borough_month_job, tr.REVENUE_BY_BOROUGH_MONTH_SQL),
    "airport_trip_share": (tr.airport_trip_share_job, tr.AIRPORT_TRIP_SHARE_SQL),
    "borough_flow_matrix": (tr.borough_flow_matrix_job, tr.BOROUGH_FLOW_MATRIX_SQL),
    "trip_duration_by_borough": (tr.trip_duration_by_borough_job, tr.TRIP_DURATION_BY_BOROUGH_SQL),
    "tip_rate_by_pickup_zone": (tr.tip_rate_by_pickup_zone_job, tr.TIP_RATE_BY_PICKUP_ZONE_SQL),
    "top_zone_pairs": (tr.top_zone_pairs_job, tr.TOP_ZONE_PAIRS_SQL),
    "zone_daily_rank": (tr.zone_daily_rank_job, tr.ZONE_DAILY_RANK_SQL),
    "busiest_hour_per_zone": (tr.busiest_hour_per_zone_job, tr.BUSIEST_HOUR_PER_ZONE_SQL),
    "longest_trip_per_month": (tr.longest_trip_per_month_job, tr.LONGEST_TRIP_PER_MONTH_SQL),
    "month_over_month_growth": (tr.month_over_month_growth_job, tr.MONTH_OVER_MONTH_GROWTH_SQL),
    "rolling_7day_trips": (tr.rolling_7day_trips_job, tr.ROLLING_7DAY_TRIPS_SQL),
    "query_loaded_tables": (tr.query_loaded_tables_job, tr.QUERY_LOADED_TABLES_SQL),
    "bad_duration_trips": (qc.bad_duration_trips_job, qc.BAD_DURATION_TRIPS_SQL),
    "late_pickup_rows": (qc.late_pickup_rows_job, qc.LATE_PICKUP_ROWS_SQL),
    "flag_value_check": (qc.flag_value_check_job, qc.FLAG_VALUE_CHECK_SQL),
    "orphan_zone_trips": (qc.orphan_zone_trips_job, qc.ORPHAN_ZONE_TRIPS_SQL),
    "negative_amount_trips": (qc.negative_amount_trips_job, qc.NEGATIVE_AMOUNT_TRIPS_SQL),
    "total_mismatch_trips": (qc.total_mismatch_trips_job, qc.TOTAL_MISMATCH_TRIPS_SQL),
    "manifest_reconciliation": (qc.manifest_reconciliation_job, qc.MANIFEST_RECONCILIATION_SQL),
    "column_null_profile": (qc.column_null_profile_job, qc.COLUMN_NULL_PROFILE_SQL),
    "file_schema_drift": (qc.file_schema_drift_job, qc.FILE_SCHEMA_DRIFT_SQL),
    "vendor_data_quality": (qc.vendor_data_quality_job, qc.VENDOR_DATA_QUALITY_SQL),
    "fare_distance_fit": (models.fare_distance_fit_job, models.FARE_DISTANCE_FIT_SQL),
    "duplicate_trip_groups": (tt.duplicate_trip_groups_job, tt.DUPLICATE_TRIP_GROUPS_SQL),
    "enrich_trips_with_zones": (tt.enrich_trips_with_zones_job, tt.ENRICH_TRIPS_WITH_ZONES_SQL),
    "head_rows": (tt.head_rows_job, tt.HEAD_ROWS_SQL),
    "profile_table": (tt.profile_table_job, tt.PROFILE_TABLE_SQL),
    "zone_lookup_nulls": (tt.zone_lookup_nulls_job, tt.ZONE_LOOKUP_NULLS_SQL),
    "trips_with_month": (tt.trips_with_month_job, tt.TRIPS_WITH_MONTH_SQL),
    "stamp_and_export": (tt.stamp_and_export_job, tt.TRIPS_STAMPED_WITH_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, name, which):
    tables = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    df = job(spark, tables)
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows(df, expected, rel=1e-6)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_null_profile_and_drift(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    trips = spark.read.parquet(f"{tables}/trip_records.parquet")
    cols = [c for c in trips.columns if c not in ("line_id", "source_file")]
    con = duck(tables)
    assert_same_rows(qc.column_null_profile(trips), con.execute(qc.column_null_profile_sql(cols)).fetchall())
    assert_same_rows(qc.file_schema_drift(trips), con.execute(qc.file_schema_drift_sql(cols)).fetchall())
