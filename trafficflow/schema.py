"""Record schemas shared by the batch and streaming code."""

from pyspark.sql import types as T

# The nine fields of one trajectory record, in record order.
RECORD_FIELDS = ("name", "dn", "orig", "dest", "t", "link", "x", "s", "v")

TRAJECTORY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("dn", T.IntegerType(), True),
        T.StructField("orig", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField("t", T.DoubleType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("s", T.DoubleType(), True),
        T.StructField("v", T.DoubleType(), True),
    ]
)

# Link values that are not road links: the simulator's status texts.
STATUS_WAITING = "waiting_at_origin"
STATUS_END = "trip_end"
STATUS_ABORTED = "trip_aborted"
STATUS_TEXTS = (STATUS_WAITING, STATUS_END, STATUS_ABORTED)

LINK_STATS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.DoubleType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("vcount", T.LongType(), False),
        T.StructField("vspeed", T.DoubleType(), True),
    ]
)

CHANGELOG_SCHEMA = T.StructType(
    LINK_STATS_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)]
)

# The Kafka source envelope, also the layout of a message table at rest.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ROAD_LINK_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("start_node", T.StringType(), True),
        T.StructField("end_node", T.StringType(), True),
        T.StructField("length", T.DoubleType(), True),
        T.StructField("free_flow_speed", T.DoubleType(), True),
        T.StructField("jam_density", T.DoubleType(), True),
        T.StructField("number_of_lanes", T.IntegerType(), True),
        T.StructField("signal_group", T.IntegerType(), True),
    ]
)

ROAD_NODE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("signal", T.ArrayType(T.DoubleType()), True),
    ]
)

DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("demand_id", T.LongType(), True),
        T.StructField("start", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField(
            "times",
            T.StructType(
                [
                    T.StructField("start", T.DoubleType(), True),
                    T.StructField("end", T.DoubleType(), True),
                ]
            ),
            True,
        ),
        T.StructField("demand", T.DoubleType(), True),
    ]
)


def subschema(*names: str) -> T.StructType:
    """The record schema narrowed to the given fields, in record order.

    Decoding JSON against a narrow schema lets the parser skip the other keys,
    which Catalyst cannot prune by itself for ``from_json``.
    """
    wanted = set(names)
    return T.StructType([f for f in TRAJECTORY_SCHEMA.fields if f.name in wanted])
