"""Readers for the trajectory log, the message topic and the road network."""

from trafficflow.sources.tables import (
    read_demands,
    read_road_links,
    read_road_nodes,
    read_trajectories,
    table_path,
)
from trafficflow.sources.topic import (
    message_stream,
    read_messages,
    stream_path,
)

__all__ = [
    "read_trajectories",
    "read_road_links",
    "read_road_nodes",
    "read_demands",
    "read_messages",
    "message_stream",
    "stream_path",
    "table_path",
]
