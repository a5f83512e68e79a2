"""A model of trip travel times, learned from one part of a run and applied to later trips.

A trip's time is regressed on the expected time and the number of links of the
least-cost path between its origin and destination. Path costs come from the same
early rows as the trips that the model learns from.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.operators.paths import all_pairs_least_cost, link_costs
from trafficflow.operators.trips import platoon_trips


def _features(trips: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["cost", "hops"], outputCol="features").transform(trips)


def _with_paths(trips: DataFrame, paths: DataFrame) -> DataFrame:
    """``trips`` with ``cost`` and ``hops`` of their least-cost path; the mean of all paths where there is none."""
    usual = paths.agg(F.coalesce(F.avg("cost"), F.lit(0.0)).alias("_cost"), F.coalesce(F.avg("hops"), F.lit(0.0)).alias("_hops"))
    stays = F.col("orig") == F.col("dest")
    joined = trips.join(paths, ["orig", "dest"], "left").join(F.broadcast(usual))  # one row
    return joined.withColumns({c: F.when(stays, 0.0).otherwise(F.coalesce(F.col(c), F.col(f"_{c}"))) for c in ("cost", "hops")})


def train(traj: DataFrame, links: DataFrame, folder: str, cutoff: float = 5400.0) -> bool:
    """Learn from the rows before ``cutoff`` and store the model under ``folder``; False without completed trips."""
    early = traj.where(F.col("t") < cutoff).checkpoint()
    paths = all_pairs_least_cost(link_costs(early, links))
    paths.write.parquet(f"{folder}/paths")
    trips = _with_paths(platoon_trips(early, links).where(F.col("travel_time").isNotNull()),
                        traj.sparkSession.read.schema(paths.schema).parquet(f"{folder}/paths"))
    trips = _features(trips.select("cost", "hops", "travel_time")).checkpoint()
    if trips.isEmpty():
        return False
    LinearRegression(labelCol="travel_time").fit(trips).save(f"{folder}/regression")
    trips.agg(F.avg("travel_time").alias("mean_time")).write.parquet(f"{folder}/constant")
    return True


def predict(trips: DataFrame, folder: str) -> DataFrame:
    """``trips`` with ``predicted``, the travel time that the model under ``folder`` expects, never below 0."""
    spark = trips.sparkSession
    paths = spark.read.schema("orig string, dest string, cost double, hops int").parquet(f"{folder}/paths")
    model = LinearRegressionModel.load(f"{folder}/regression").setPredictionCol("_time")
    scored = model.transform(_features(_with_paths(trips, paths)))
    return scored.select(*trips.columns, F.greatest("_time", F.lit(0.0)).alias("predicted"))


def prediction_error(scored: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """One row: finished trips, their mean error and the mean error if the learned mean time were always predicted."""
    constant = spark.read.parquet(f"{folder}/constant")
    return scored.where(F.col("travel_time").isNotNull()).join(F.broadcast(constant)).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.abs(F.col("predicted") - F.col("travel_time"))).alias("mean_error"),
        F.avg(F.abs(F.col("mean_time") - F.col("travel_time"))).alias("constant_error"),
    )


def later_trips(traj: DataFrame, links: DataFrame, cutoff: float = 5400.0) -> DataFrame:
    """The trips that depart at or after ``cutoff``, with what is known of them."""
    return platoon_trips(traj, links).where(F.col("depart") >= cutoff).select("name", "orig", "dest", "depart", "travel_time")
