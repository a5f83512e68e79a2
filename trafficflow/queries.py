"""Named jobs over a folder of tables.

Each function takes a session and a folder holding ``trajectories``,
``messages``, ``road_links``, ``road_nodes`` and ``demands`` as Parquet, reads
what it needs with the fixed schemas and returns the job's result as a
DataFrame. Jobs that write tables put them in a new folder under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow import sources
from trafficflow.operators import link_stats as ls
from trafficflow.operators import messages as msg
from trafficflow.operators import moving as mv
from trafficflow.operators import network_use as use
from trafficflow.operators import jams, maps, paths, patterns, quality, routing, signals, traversals, trip_times, trips
from trafficflow.plans import store, warehouse
from trafficflow.session import run_dir


def _traj(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_trajectories(spark, sources.table_path(folder, "trajectories"))


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_road_links(spark, sources.table_path(folder, "road_links"))


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_road_nodes(spark, sources.table_path(folder, "road_nodes"))


def _demands(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_demands(spark, sources.table_path(folder, "demands"))


def _messages(spark: SparkSession, folder: str, starting_offsets="earliest") -> DataFrame:
    return sources.read_messages(spark, sources.table_path(folder, "messages"),
                                 starting_offsets=starting_offsets)


# Scans and filters -------------------------------------------------------

def trajectory_scan(spark, folder):
    """The trajectory log with the fixed record schema."""
    return _traj(spark, folder)


def message_scan(spark, folder):
    """The topic from its earliest offsets: partition, offset, timestamp, value."""
    return _messages(spark, folder, "earliest")


def moving_filter(spark, folder):
    """Rows of moving platoons only."""
    return mv.moving(_traj(spark, folder))


def snapshot_at(spark, folder, t: float = 3600.0):
    """The moving rows at one exact time."""
    return mv.snapshot_at(_traj(spark, folder), t)


def timeline(spark, folder):
    """Distinct times of moving rows with their replay step."""
    return mv.timeline(_traj(spark, folder))


def filter_audit(spark, folder):
    """Row counts before and after the moving filter."""
    return mv.filter_audit(_traj(spark, folder))


def preview(spark, folder):
    """The first twenty rows in time order."""
    return mv.preview(_traj(spark, folder), 20)


def busiest_time_steps(spark, folder):
    """The ten time steps with the most moving records."""
    return mv.busiest_time_steps(_traj(spark, folder), 10)


# Messages ------------------------------------------------------------------

def decode_messages(spark, folder):
    """Every message decoded into the nine record fields."""
    return msg.decode_records(_messages(spark, folder))


def encode_messages(spark, folder):
    """Moving rows with their JSON message value."""
    return msg.encode_messages(_traj(spark, folder))


def encode_decode_roundtrip(spark, folder):
    """Every row encoded and decoded again."""
    return msg.encode_decode_roundtrip(_traj(spark, folder))


def decode_failure_report(spark, folder):
    """Messages per decode class."""
    return msg.decode_failure_report(_messages(spark, folder))


def message_backlog(spark, folder):
    """Per-partition size and range of the topic."""
    return msg.message_backlog(_messages(spark, folder))


def late_message_report(spark, folder):
    """Per-partition count of messages behind in simulation time."""
    return msg.late_message_report(_messages(spark, folder))


# Link statistics -----------------------------------------------------------

def link_stats(spark, folder):
    """Flagship: moving records and mean speed per exact (t, link)."""
    return ls.moving_link_stats(_traj(spark, folder))


def message_link_stats(spark, folder):
    """Link statistics over every decoded message."""
    return ls.message_link_stats(_messages(spark, folder))


def link_stats_with_network(spark, folder):
    return ls.link_stats_with_network(_traj(spark, folder), _links(spark, folder))


def link_vehicle_stats(spark, folder):
    return ls.link_vehicle_stats(_traj(spark, folder))


def link_stats_by_window(spark, folder):
    return ls.link_stats_by_window(_traj(spark, folder), 300.0)


def link_speed_sliding(spark, folder):
    return ls.link_speed_sliding(_traj(spark, folder), 300.0, 60.0)


def link_stats_rollup(spark, folder):
    return ls.link_stats_rollup(_traj(spark, folder))


def link_speed_percentiles(spark, folder):
    return ls.link_speed_percentiles(_traj(spark, folder))


def link_speed_quantiles_approx(spark, folder):
    return ls.link_speed_quantiles_approx(_traj(spark, folder))


def distinct_platoons_per_link(spark, folder):
    return ls.distinct_platoons_per_link(_traj(spark, folder))


def distinct_platoons_per_link_approx(spark, folder):
    return ls.distinct_platoons_per_link_approx(_traj(spark, folder))


def top_congested_links(spark, folder):
    return ls.top_congested_links(_traj(spark, folder), _links(spark, folder), 5, 20)


def speed_histogram(spark, folder):
    return ls.speed_histogram(_traj(spark, folder), 2.0)


def link_density_flow(spark, folder):
    return ls.link_density_flow(_traj(spark, folder), _links(spark, folder))


def link_speed_anomalies(spark, folder):
    return ls.link_speed_anomalies(_traj(spark, folder), 3.0)


def fundamental_diagram_fit(spark, folder):
    return ls.fundamental_diagram_fit(_traj(spark, folder), _links(spark, folder))


def link_speed_forecast(spark, folder):
    return ls.link_speed_forecast(_traj(spark, folder), _links(spark, folder))


def intersection_delay(spark, folder):
    return ls.intersection_delay(_traj(spark, folder), _links(spark, folder), _nodes(spark, folder), 5.0)


# Trips -----------------------------------------------------------------------

def platoon_trips(spark, folder):
    return trips.platoon_trips(_traj(spark, folder), _links(spark, folder))


def od_matrix(spark, folder):
    return trips.od_matrix(_traj(spark, folder), _links(spark, folder))


def od_travel_times(spark, folder):
    return trips.od_travel_times(_traj(spark, folder), _links(spark, folder))


def od_travel_time_quantiles_approx(spark, folder):
    return trips.od_travel_time_quantiles_approx(_traj(spark, folder), _links(spark, folder))


def trip_status_counts(spark, folder):
    return trips.trip_status_counts(_traj(spark, folder), _links(spark, folder))


def longest_trips(spark, folder):
    return trips.longest_trips(_traj(spark, folder), _links(spark, folder), 10)


def origin_wait_times(spark, folder):
    return trips.origin_wait_times(_traj(spark, folder), _links(spark, folder))


def trip_summary(spark, folder):
    return trips.trip_summary(_traj(spark, folder))


def demand_vs_departures(spark, folder):
    return trips.demand_vs_departures(_demands(spark, folder), _traj(spark, folder), 60.0)


# Traversals and routes ---------------------------------------------------------

def link_traversals(spark, folder):
    return traversals.link_traversals(_traj(spark, folder), _links(spark, folder))


def link_travel_times(spark, folder):
    return traversals.link_travel_times(_traj(spark, folder), _links(spark, folder))


def vehicle_routes(spark, folder):
    return traversals.vehicle_routes(_traj(spark, folder), _links(spark, folder))


def top_routes(spark, folder):
    return traversals.top_routes(_traj(spark, folder), _links(spark, folder), 10)


def od_route_shares(spark, folder):
    return traversals.od_route_shares(_traj(spark, folder), _links(spark, folder))


def stop_episodes(spark, folder):
    return traversals.stop_episodes(_traj(spark, folder), _links(spark, folder))


def link_vehicle_distance(spark, folder):
    return traversals.link_vehicle_distance(_traj(spark, folder), _links(spark, folder))


def shortest_travel_times(spark, folder):
    return paths.shortest_travel_times(_traj(spark, folder), _links(spark, folder))


def network_reachability(spark, folder):
    return paths.network_reachability(_traj(spark, folder), _links(spark, folder), 300.0)


def alternative_routes(spark, folder):
    return routing.alternative_routes(_traj(spark, folder), _links(spark, folder))


def link_closure_impact(spark, folder):
    return routing.link_closure_impact(_traj(spark, folder), _links(spark, folder))


def traffic_assignment(spark, folder):
    return routing.traffic_assignment(_demands(spark, folder), _links(spark, folder))


# Network use ---------------------------------------------------------------------

def turning_movements(spark, folder):
    return use.turning_movements(_traj(spark, folder), _links(spark, folder))


def select_link_analysis(spark, folder):
    return use.select_link_analysis(_traj(spark, folder), _links(spark, folder))


def link_occupancy_heatmap(spark, folder):
    return use.link_occupancy_heatmap(_traj(spark, folder), _links(spark, folder))


def platoon_speed_profile(spark, folder):
    return use.platoon_speed_profile(_traj(spark, folder), _links(spark, folder))


def compare_runs(spark, folder):
    """The run in the message topic against the recorded log."""
    live = msg.decode_records(_messages(spark, folder), keep=())
    return use.compare_runs(live, _traj(spark, folder), _links(spark, folder), 300.0)


def traffic_jams(spark, folder):
    return jams.traffic_jams(_traj(spark, folder), _links(spark, folder))


def signal_cycle_delay(spark, folder):
    return signals.signal_cycle_delay(_traj(spark, folder), _links(spark, folder), _nodes(spark, folder))


def signal_timing_plan(spark, folder):
    return signals.signal_timing_plan(_traj(spark, folder), _links(spark, folder), _nodes(spark, folder))


def link_speed_map_tiles(spark, folder):
    return maps.link_speed_map_tiles(_traj(spark, folder), _links(spark, folder), _nodes(spark, folder))


def platoon_map_positions(spark, folder):
    return maps.platoon_map_positions(_traj(spark, folder), _links(spark, folder), _nodes(spark, folder))


def platoon_convoys(spark, folder):
    return patterns.platoon_convoys(_traj(spark, folder), _links(spark, folder))


def frequent_route_parts(spark, folder):
    return patterns.frequent_route_parts(_traj(spark, folder), _links(spark, folder))


def link_speed_shifts(spark, folder):
    return patterns.link_speed_shifts(_traj(spark, folder), _links(spark, folder))


def trip_time_model(spark, folder, cutoff=5400.0):
    """Train and store the travel-time model, score the later trips and store the errors beside it."""
    traj, links, out = _traj(spark, folder), _links(spark, folder), run_dir(spark, "trip-times")
    trips_after = trip_times.later_trips(traj, links, cutoff)
    if not trip_times.train(traj, links, f"{out}/model", cutoff):
        return trips_after.select("name", "depart", "travel_time", F.lit(None).cast("double").alias("predicted"))
    trip_times.predict(trips_after, f"{out}/model").write.parquet(f"{out}/trips")
    scored = spark.read.parquet(f"{out}/trips")
    trip_times.prediction_error(scored, spark, f"{out}/model").write.parquet(f"{out}/errors")
    return scored.select("name", "depart", "travel_time", "predicted")


# Quality -------------------------------------------------------------------------

def validate_trajectories(spark, folder):
    """Write the clean and quarantine tables; return the quarantine table read back."""
    out = run_dir(spark, "validation")
    counts = store.run_validation(_traj(spark, folder), _links(spark, folder), f"{out}/rows")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return store.read_quarantine(spark, f"{out}/rows")


def trajectory_quality_report(spark, folder):
    return quality.trajectory_quality_report(_traj(spark, folder))


def duplicate_records(spark, folder):
    return quality.duplicate_records(_traj(spark, folder))


def trajectory_gaps(spark, folder):
    return quality.trajectory_gaps(_traj(spark, folder), 5.0)


# Stored tables -------------------------------------------------------------------

def partitioned_trajectory_store(spark, folder):
    """Load the log into an hour-partitioned table; return the table read back."""
    path = f"{run_dir(spark, 'trajectory-store')}/table"
    traj = _traj(spark, folder)
    store.write_partitioned_store(traj, path)
    return store.read_partitioned_store(spark, path)


def merge_link_stats_increment(spark, folder):
    """Merge the statistics of slices of the log into a stored table; return the table."""
    return store.merge_in_slices(spark, _traj(spark, folder), f"{run_dir(spark, 'stats-store')}/store")


def live_run_warehouse(spark, folder):
    """Load the message topic into a new warehouse; return its table of visits to road links."""
    path = run_dir(spark, "warehouse")
    warehouse.load_live_run(_messages(spark, folder), _links(spark, folder), path)
    return warehouse.read_visits(spark, path)
