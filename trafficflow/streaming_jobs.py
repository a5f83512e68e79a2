"""Named streaming jobs over a folder of tables.

Each function reads the folder's message table as a stream, runs its
queries until everything present has been consumed (an ``availableNow``
trigger), and returns what the queries stored, read back. Outputs and
checkpoints go to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow import sources
from trafficflow.operators.paths import all_pairs_least_cost, link_costs
from trafficflow.plans.keyed_table import KeyedTable
from trafficflow.session import run_dir
from trafficflow.streaming import consumer as C
from trafficflow.streaming import replay as R
from trafficflow.streaming import stateful as S
from trafficflow.streaming.changelog import BatchTable, latest_batch_rows, latest_by_key

ALL_AVAILABLE = {"availableNow": True}


def _stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return sources.message_stream(spark, sources.table_path(folder, "messages"),
                                  max_per_trigger=max_files)


def _run(spark: SparkSession, queries) -> None:
    C.await_queries(spark, list(queries))


def _changelog_job(spark, stats: DataFrame, name: str, keys, schema: str):
    out = run_dir(spark, name)
    table = BatchTable(f"{out}/changelog", keys)
    _run(spark, [C.start_changelog(stats, table, f"{out}/checkpoint", ALL_AVAILABLE)])
    return table.read(spark, schema)


def ingest_raw_archive(spark, folder):
    """Consumer query one: decode every message and append it to the raw archive."""
    out = run_dir(spark, "raw-archive")
    records = C.decode_stream(_stream(spark, folder))
    _run(spark, [C.start_raw_archive(records, f"{out}/archive", f"{out}/checkpoint", trigger=ALL_AVAILABLE)])
    return C.read_archive(spark, f"{out}/archive")


def stream_link_stats(spark, folder):
    """Consumer query two: running statistics, changelog per batch; returns the latest versions."""
    stats = C.stream_stats(_stream(spark, folder))
    changelog = _changelog_job(spark, stats, "stats-changelog", C.STATS_KEYS, C.STATS_DDL)
    return latest_by_key(changelog, C.STATS_KEYS, C.STATS_VALUES)


def console_link_stats(spark, folder):
    """Consumer query three: print changed statistics; returns the last version printed per key."""
    out = run_dir(spark, "console")
    stats = C.stream_stats(_stream(spark, folder))
    _run(spark, [C.start_console(spark, stats, ALL_AVAILABLE, record_to=f"{out}/printed")])
    return C.read_stats_latest(spark, f"{out}/printed")


def traffic_consumer(spark, folder):
    """The consumer program: archive, changelog and console from one stream definition.

    Returns raw_rows (archive rows), n_groups (keys of the latest view) and
    counted_rows (sum of their vcount), which equals raw_rows.
    """
    out = run_dir(spark, "consumer")
    queries = C.start_consumer(spark, _stream(spark, folder), f"{out}/archive", f"{out}/changelog",
                               f"{out}/checkpoints", trigger=ALL_AVAILABLE,
                               console_record_to=f"{out}/printed")
    _run(spark, queries)
    return consumer_totals(spark, f"{out}/archive", f"{out}/changelog")


def consumer_totals(spark, archive_path: str, changelog_path: str) -> DataFrame:
    """One row: archive rows, keys of the latest statistics and the sum of their counts."""
    raw = C.read_archive(spark, archive_path).agg(F.count(F.lit(1)).alias("raw_rows"))
    latest = C.read_stats_latest(spark, changelog_path).agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("vcount").cast("long").alias("counted_rows")
    )
    return raw.crossJoin(latest)


def _upsert_job(spark, rows: DataFrame, name: str, keys, schema: str) -> DataFrame:
    out = run_dir(spark, name)
    table = KeyedTable(f"{out}/table", schema, keys)
    _run(spark, [C.start_changelog(rows, table, f"{out}/checkpoint", ALL_AVAILABLE)])
    return table.read(spark)


def link_stats_upsert(spark, folder):
    """Table of current statistics, one row per (time, link), upserted by every micro-batch."""
    stats = C.stream_stats(_stream(spark, folder))
    return _upsert_job(spark, stats, "stats-upsert", C.STATS_KEYS, C.STATS_DDL)


def stream_watermark_link_stats(spark, folder):
    """Final statistics of closed (t, link) groups under a 60-second watermark."""
    out = run_dir(spark, "watermark-stats")
    stats = S.watermarked_link_stats(_stream(spark, folder), "60 seconds")
    writer = (
        stats.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
    )
    _run(spark, [writer.start(f"{out}/final")])
    return spark.read.schema(C.STATS_DDL).parquet(f"{out}/final")


def stream_dedup_link_stats(spark, folder):
    """Running statistics counting each distinct message value once; latest versions."""
    stats = S.deduplicated_link_stats(_stream(spark, folder))
    changelog = _changelog_job(spark, stats, "dedup-stats", C.STATS_KEYS, C.STATS_DDL)
    return latest_by_key(changelog, C.STATS_KEYS, C.STATS_VALUES)


def stream_quarantine_messages(spark, folder):
    """Archive usable records and quarantine the rest; returns the quarantine table."""
    out = run_dir(spark, "quarantine")
    split = S.QuarantineSplit(f"{out}/archive", f"{out}/quarantine")
    query = (
        _stream(spark, folder).writeStream.foreachBatch(split)
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    _run(spark, [query])
    return spark.read.schema(
        "partition int, offset bigint, value binary, reason string, batch_id bigint"
    ).parquet(f"{out}/quarantine").drop("batch_id")


def stream_windowed_link_speed(spark, folder):
    """Running statistics per one-minute window and link; latest versions."""
    stats = S.windowed_link_speed(_stream(spark, folder), 60.0)
    keys = ("window_start", "link")
    changelog = _changelog_job(spark, stats, "windowed-stats", keys,
                               "window_start double, link string, vcount bigint, vspeed double")
    return latest_by_key(changelog, keys, C.STATS_VALUES)


def stream_link_alerts(spark, folder):
    """Congestion alerts: windows whose latest version qualifies."""
    links = sources.read_road_links(spark, sources.table_path(folder, "road_links"))
    stats = S.link_alert_windows(_stream(spark, folder), links, 60.0, 5, 0.3)
    keys = ("window_start", "link")
    changelog = _changelog_job(
        spark, stats, "link-alerts", keys,
        "window_start double, link string, vcount bigint, vspeed double, speed_ratio double, alert boolean",
    )
    latest = latest_by_key(changelog, keys, ("vcount", "vspeed", "speed_ratio", "alert"))
    return latest.where(F.col("alert")).drop("alert")


def stream_platoon_positions(spark, folder):
    """Table of every platoon's latest known position, upserted by every micro-batch."""
    return _upsert_job(spark, S.platoon_positions(_stream(spark, folder)), "platoon-positions", ("name",),
                       "name string, t double, link string, x double, s double, v double")


def stream_arrival_times(spark, folder):
    """Table of expected arrivals, one row per platoon and road link, upserted by every micro-batch."""
    links = sources.read_road_links(spark, sources.table_path(folder, "road_links"))
    traj = sources.read_trajectories(spark, sources.table_path(folder, "trajectories"))
    costs = link_costs(traj, links).checkpoint()
    rows = S.arrival_times(_stream(spark, folder), costs, links, all_pairs_least_cost(costs))
    return _upsert_job(spark, rows, "arrival-times", ("name", "link"),
                       "name string, link string, t double, dest string, remaining_time double, arrival double")


def stream_trip_sessions(spark, folder):
    """Activity sessions per platoon after the whole topic is consumed."""
    sessions = S.trip_sessions(_stream(spark, folder), 60.0)
    changelog = _changelog_job(
        spark, sessions, "trip-sessions", ("name",),
        "name string, session_start double, session_end double, records bigint",
    )
    return latest_batch_rows(changelog, "name").drop("batch_id")


def stream_distinct_platoons_approx(spark, folder):
    """Approximate distinct platoons per hour and link from the stream."""
    est = S.distinct_platoons_approx(_stream(spark, folder))
    keys = ("hour", "link")
    changelog = _changelog_job(spark, est, "distinct-platoons", keys,
                               "hour int, link string, platoons bigint")
    return latest_by_key(changelog, keys, ("platoons",))


def publish_trajectories(spark, folder):
    """Bulk producer into a folder topic; returns the published messages decoded, with step."""
    out = run_dir(spark, "publish")
    traj = sources.read_trajectories(spark, sources.table_path(folder, "trajectories"))
    R.publish_bulk(spark, traj, topic_path=f"{out}/topic", staging_path=f"{out}/staging")
    return R.read_published(spark, f"{out}/topic")


def paced_replay(spark, folder):
    """Paced producer into a folder topic, one step per release; returns what it published."""
    out = run_dir(spark, "replay")
    traj = sources.read_trajectories(spark, sources.table_path(folder, "trajectories"))
    R.paced_replay(spark, traj, staging_path=f"{out}/staging", topic_path=f"{out}/topic", pause=0.0)
    return R.read_published(spark, f"{out}/topic")


def end_to_end_replay(spark, folder):
    """Replay the log into a folder topic and consume it; returns the latest statistics."""
    out = run_dir(spark, "end-to-end")
    traj = sources.read_trajectories(spark, sources.table_path(folder, "trajectories"))
    R.paced_replay(spark, traj, staging_path=f"{out}/staging", topic_path=f"{out}/topic", pause=0.0)
    stream = sources.message_stream(spark, f"{out}/topic")
    queries = C.start_consumer(spark, stream, f"{out}/archive", f"{out}/changelog",
                               f"{out}/checkpoints", trigger=ALL_AVAILABLE, console=False)
    _run(spark, queries)
    return C.read_stats_latest(spark, f"{out}/changelog")
