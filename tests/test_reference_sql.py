"""Each batch job against its reference SQL in DuckDB, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from trafficflow import queries as Q
from trafficflow.operators import link_stats as ls
from trafficflow.operators import messages as msg
from trafficflow.operators import moving as mv
from trafficflow.operators import network_use as use
from trafficflow.operators import quality, traversals, trips

CASES = [
    (Q.trajectory_scan, "SELECT * FROM trajectories"),
    (Q.moving_filter, mv.MOVING_ROWS_SQL),
    (Q.snapshot_at, mv.SNAPSHOT_AT_3600_SQL),
    (Q.timeline, mv.TIMELINE_SQL),
    (Q.filter_audit, mv.FILTER_AUDIT_SQL),
    (Q.preview, mv.PREVIEW_SQL),
    (Q.busiest_time_steps, mv.BUSIEST_TIME_STEPS_SQL),
    (Q.link_stats, ls.LINK_STATS_SQL),
    (Q.link_stats_with_network, ls.LINK_STATS_WITH_NETWORK_SQL),
    (Q.link_vehicle_stats, ls.LINK_VEHICLE_STATS_SQL),
    (Q.link_stats_by_window, ls.LINK_STATS_BY_WINDOW_SQL),
    (Q.link_speed_sliding, ls.LINK_SPEED_SLIDING_SQL),
    (Q.link_stats_rollup, ls.LINK_STATS_ROLLUP_SQL),
    (Q.link_speed_percentiles, ls.LINK_SPEED_PERCENTILES_SQL),
    (Q.distinct_platoons_per_link, ls.DISTINCT_PLATOONS_PER_LINK_SQL),
    (Q.top_congested_links, ls.TOP_CONGESTED_LINKS_SQL),
    (Q.speed_histogram, ls.SPEED_HISTOGRAM_SQL),
    (Q.link_density_flow, ls.LINK_DENSITY_FLOW_SQL),
    (Q.link_speed_anomalies, ls.LINK_SPEED_ANOMALIES_SQL),
    (Q.fundamental_diagram_fit, ls.FUNDAMENTAL_DIAGRAM_FIT_SQL),
    (Q.intersection_delay, ls.INTERSECTION_DELAY_SQL),
    (Q.platoon_trips, trips.PLATOON_TRIPS_SQL),
    (Q.od_matrix, trips.OD_MATRIX_SQL),
    (Q.od_travel_times, trips.OD_TRAVEL_TIMES_SQL),
    (Q.trip_status_counts, trips.TRIP_STATUS_COUNTS_SQL),
    (Q.longest_trips, trips.LONGEST_TRIPS_SQL),
    (Q.origin_wait_times, trips.ORIGIN_WAIT_TIMES_SQL),
    (Q.trip_summary, trips.TRIP_SUMMARY_SQL),
    (Q.demand_vs_departures, trips.DEMAND_VS_DEPARTURES_SQL),
    (Q.link_traversals, traversals.LINK_TRAVERSALS_SQL),
    (Q.link_travel_times, traversals.LINK_TRAVEL_TIMES_SQL),
    (Q.vehicle_routes, traversals.VEHICLE_ROUTES_SQL),
    (Q.top_routes, traversals.TOP_ROUTES_SQL),
    (Q.od_route_shares, traversals.OD_ROUTE_SHARES_SQL),
    (Q.stop_episodes, traversals.STOP_EPISODES_SQL),
    (Q.link_vehicle_distance, traversals.LINK_VEHICLE_DISTANCE_SQL),
    (Q.validate_trajectories, quality.VALIDATE_TRAJECTORIES_SQL),
    (Q.trajectory_quality_report, quality.TRAJECTORY_QUALITY_REPORT_SQL),
    (Q.duplicate_records, quality.DUPLICATE_RECORDS_SQL),
    (Q.trajectory_gaps, quality.TRAJECTORY_GAPS_SQL),
    (Q.message_scan, msg.MESSAGE_SCAN_SQL),
    (Q.message_backlog, msg.MESSAGE_BACKLOG_SQL),
    (Q.partitioned_trajectory_store,
     "SELECT *, CASE WHEN NOT isnan(t) THEN CAST(FLOOR(t / 3600.0) AS INT) END AS hour FROM trajectories"),
    (Q.merge_link_stats_increment, ls.LINK_STATS_SQL),
    (Q.select_link_analysis, use.SELECT_LINK_ANALYSIS_SQL),
    (Q.link_occupancy_heatmap, use.LINK_OCCUPANCY_HEATMAP_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), folder, sql)
