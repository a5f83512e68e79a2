"""Batch readers with fixed schemas.

Every reader passes its schema to the scan, so no file is opened to infer
one, a column missing from the files reads as null, and extra columns are
never materialised. Filters and projections applied later are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficflow.schema import (
    DEMAND_SCHEMA,
    ROAD_LINK_SCHEMA,
    ROAD_NODE_SCHEMA,
    TRAJECTORY_SCHEMA,
)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Conventional location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def _read(spark: SparkSession, path: str, schema, fmt: str, options: dict | None) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_trajectories(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """The simulator's travel log with the nine-field record schema.

    One row per stored row; nothing is filtered, renamed or cast.
    """
    return _read(spark, path, TRAJECTORY_SCHEMA, fmt, options)


def read_road_links(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Directed road links: name, end nodes, length, free-flow speed, lanes."""
    return _read(spark, path, ROAD_LINK_SCHEMA, fmt, None)


def read_road_nodes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Intersections with coordinates and signal green times."""
    return _read(spark, path, ROAD_NODE_SCHEMA, fmt, None)


def read_demands(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scheduled origin-destination demand entries."""
    return _read(spark, path, DEMAND_SCHEMA, fmt, None)
