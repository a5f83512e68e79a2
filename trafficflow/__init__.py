"""trafficflow: road-traffic trajectory analytics on Apache Spark.

The library keeps the records of moving platoons, encodes and decodes them as
JSON messages, computes link statistics (record count and mean speed per road
link and time step) in batch and in Structured Streaming, and derives trips,
link traversals, routes and data-quality reports from the trajectory log.

Every transform is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst can push filters into the scan, prune columns and
plan partial aggregation.
"""

__version__ = "0.1.0"
