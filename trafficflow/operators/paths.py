"""Least expected travel times between all pairs of nodes.

Link costs are observed mean traversal times, or free-flow time for links
never traversed. Best paths of up to four links are joined once. All-pairs
least costs then follow by semi-naive extension: each round extends only the
pairs whose best path changed in the previous round, by those short paths. The
rows a round handles are the changed pairs times the nodes near their end, not
all pairs times all pairs, and the number of rounds is a quarter of the links on
the longest least-cost path. Each pair keeps the lexicographically
least (cost, links) so that, among least-cost paths, the one with the fewest
links wins. Rounds are checkpointed into the shared checkpoint folder to cut
the lineage of the iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficflow.operators.traversals import link_traversals

# Costs are compared in whole microseconds, so that paths whose exact costs
# are equal but whose floating-point sums differ in the last bits count as
# ties and are separated by their number of links.
_COST_UNITS = 1_000_000


def link_costs(traj: DataFrame, links: DataFrame) -> DataFrame:
    """One row per road link: its name, start node, end node and expected travel time."""
    observed = (
        link_traversals(traj, links)
        .where(F.col("travel_time").isNotNull())
        .groupBy("link")
        .agg(F.avg("travel_time").alias("_mean"))
    )
    return links.join(observed, "link", "left").select(
        "link",
        F.col("start_node").alias("src"),
        F.col("end_node").alias("dst"),
        F.coalesce(F.col("_mean"), F.col("length") / F.col("free_flow_speed")).alias("cost"),
    )


def _key(cost, hops):
    return F.struct(F.round(cost * F.lit(_COST_UNITS)).cast("long").alias("units"), hops.cast("int").alias("hops"))


def _best(paths: DataFrame) -> DataFrame:
    """The least (cost, links) per pair; ``key`` is what paths are compared by."""
    return (
        paths.withColumn("key", _key(F.col("cost"), F.col("hops")))
        .groupBy("orig", "dest")
        .agg(F.min("key").alias("key"), F.min_by("cost", "key").alias("cost"))
        .withColumn("hops", F.col("key.hops"))
    )


def _extend(a: DataFrame, b: DataFrame) -> DataFrame:
    """Paths of ``a`` followed by paths of ``b`` that start where they end."""
    return a.alias("a").join(b.alias("b"), F.col("a.dest") == F.col("b.orig")).where(
        F.col("a.orig") != F.col("b.dest")
    ).select(
        F.col("a.orig").alias("orig"),
        F.col("b.dest").alias("dest"),
        (F.col("a.cost") + F.col("b.cost")).alias("cost"),
        (F.col("a.hops") + F.col("b.hops")).alias("hops"),
    )


def _merge(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """The next state: best (cost, hops) per pair and whether a candidate improved it.

    One aggregate over the old state and the new candidates, so each round
    reads the previous state once and the plan grows linearly with rounds.
    """
    rows = state.select("orig", "dest", "cost", "key", F.lit(False).alias("_new")).unionByName(
        candidates.select(
            "orig", "dest", "cost", _key(F.col("cost"), F.col("hops")).alias("key"),
            F.lit(True).alias("_new"),
        )
    )
    return (
        rows.groupBy("orig", "dest")
        .agg(
            F.min("key").alias("key"),
            F.min_by("cost", "key").alias("cost"),
            F.min(F.when(~F.col("_new"), F.col("key"))).alias("_old"),
            F.min(F.when(F.col("_new"), F.col("key"))).alias("_cand"),
        )
        .select(
            "orig", "dest", "cost", "key",
            F.col("key.hops").alias("hops"),
            (F.col("_old").isNull() | (F.col("_cand") < F.col("_old"))).alias("changed"),
        )
    )


def all_pairs_least_cost(edges: DataFrame, max_rounds: int | None = None,
                         checkpoint_every: int = 4, budget: float = float("inf")) -> DataFrame:
    """(orig, dest, cost, hops) of least-cost paths over ``edges`` (src, dst, cost).

    Semi-naive extension: a round appends a best path of up to four edges to the
    pairs that changed in the previous round; other pairs were extended before.
    The iteration stops when no pair changes, which happens after at most as
    many rounds as there are nodes, since costs are positive. The short paths
    are joined by plain equi-join, so Spark broadcasts them only when their
    measured size is under the broadcast threshold. Rounds are cached and
    checkpointed every ``checkpoint_every`` rounds, so recovery after a lost
    executor replays at most that many rounds. Paths that cost a millionth or more
    above ``budget`` are dropped as soon as they are found.
    """
    within = F.col("cost") < F.lit(budget + 1e-6) if budget < float("inf") else F.lit(True)
    cols = ["orig", "dest", "cost", "hops"]
    steps = _best(
        edges.where(F.col("src") != F.col("dst")).select(
            F.col("src").alias("orig"), F.col("dst").alias("dest"), "cost", F.lit(1).alias("hops")
        ).where(within)
    ).select(*cols).checkpoint(eager=True)
    for _ in range(2):
        steps = _best(steps.unionByName(_extend(steps, steps).where(within))).select(*cols).checkpoint(eager=True)
    if max_rounds is None:
        max_rounds = max(steps.select("orig").union(steps.select("dest")).distinct().count(), 1)
    state = _best(steps).withColumn("changed", F.lit(True)).checkpoint(eager=True)
    round_no = 0
    while round_no < max_rounds:
        # A batch of rounds runs as one job; once nothing changes, further
        # rounds have no candidates and leave the state as it is, so
        # convergence is only tested where the batch is checkpointed.
        cached = []
        for _ in range(min(checkpoint_every, max_rounds - round_no)):
            candidates = _extend(state.where("changed").select(*cols), steps).where(within)
            state = _merge(state, candidates).persist()
            cached.append(state)
            round_no += 1
        state = state.checkpoint(eager=True)
        for df in cached:
            df.unpersist()
        if state.where("changed").isEmpty():
            break
    return state.select(*cols)


def shortest_travel_times(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Least expected travel time and fewest links for every connected ordered node pair."""
    best = all_pairs_least_cost(link_costs(traj, links))
    return best.select(
        "orig", "dest", F.col("cost").alias("travel_time"), F.col("hops").cast("int").alias("hops")
    )


def network_reachability(traj: DataFrame, links: DataFrame, budget: float = 300.0) -> DataFrame:
    """The nodes reachable from every node within ``budget`` seconds, itself included at 0."""
    best = all_pairs_least_cost(link_costs(traj, links), budget=budget)
    nodes = links.select(F.explode(F.array("start_node", "end_node")).alias("orig")).where("orig IS NOT NULL").distinct()
    return best.select("orig", F.col("dest").alias("node"), F.col("cost").alias("travel_time")).unionByName(
        nodes.select("orig", F.col("orig").alias("node"), F.lit(0.0).alias("travel_time")))
