"""Reports and checks agree with their DuckDB statements on the sf0.01 and odd inputs."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir
from tripstar.plans import checks, deliveries, reports, trip_versions

REPORTS = [
    (reports, "daily_trip_summary"),
    (reports, "revenue_by_payment_month"),
    (reports, "borough_flow_matrix"),
    (reports, "top_pickup_zones_month"),
    (reports, "weekend_share_by_zone"),
    (reports, "tip_rate_by_payment_borough"),
    (reports, "rate_code_mix_month"),
    (reports, "hourly_demand_profile"),
    (reports, "duration_percentiles_by_zone"),
    (reports, "zone_pair_speed"),
    (reports, "vendor_share_month"),
    (reports, "passenger_status_month"),
    (reports, "rolling_7day_trips_borough"),
    (reports, "revenue_month_over_month"),
    (reports, "surcharge_revenue_month"),
    (reports, "zone_daily_activity"),
    (reports, "zone_name_history"),
    (reports, "trip_revision_summary"),
    (trip_versions, "revenue_restatements"),
    (trip_versions, "revenue_net_of_reversals"),
    (trip_versions, "peak_trips_in_progress"),
    (trip_versions, "publish_trip_mart"),
    (deliveries, "reconcile_deliveries"),
    (deliveries, "find_resent_deliveries"),
    (checks, "dq_vendor_values"),
    (checks, "dq_bad_timestamps"),
    (checks, "dq_flag_values"),
    (checks, "dq_rate_code_values"),
    (checks, "dq_null_locations"),
    (checks, "dq_passenger_values"),
    (checks, "dq_nonpositive_passengers"),
    (checks, "dq_null_zone_id"),
    (checks, "dq_untrimmed_borough"),
    (checks, "dq_untrimmed_zone"),
    (checks, "dq_untrimmed_service_zone"),
    (checks, "dq_orphan_locations"),
    (checks, "dq_null_counts_by_file"),
    (checks, "dq_late_deliveries"),
    (checks, "dq_duplicate_trip_ids"),
    (checks, "bronze_load_audit"),
    (checks, "quarantine_reason_summary"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_matches_sql(spark, folder, module, name):
    d = sf_dir(folder)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    df = job(spark, d)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_for(d), sql))
