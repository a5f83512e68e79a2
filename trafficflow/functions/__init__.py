"""Column expressions shared by the batch and streaming jobs."""

from trafficflow.functions.codec import (
    classify_message,
    decode_values,
    encode_record,
    encode_records,
)
from trafficflow.functions.predicates import (
    hour_of,
    is_moving,
    is_number,
    slot_of,
)

__all__ = [
    "encode_record",
    "encode_records",
    "decode_values",
    "classify_message",
    "is_moving",
    "is_number",
    "hour_of",
    "slot_of",
]
