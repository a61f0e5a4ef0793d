"""Connected components of a graph of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.workspace import checkpointed, working_tables

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has two columns of the same sortable type. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the node with the lowest hash among itself and its
    neighbours. Each iteration shrinks the graph by a constant factor, even for long chains. Once no
    edges remain, the labels are propagated back through the contraction steps.
    """
    spark = edges.sparkSession
    max_partitions = parallelism = spark.sparkContext.defaultParallelism
    with working_tables(spark) as materialize:
        edges, leader_mappings = materialize(_normalize_edges(edges)), []
        while edge_count := edges.count():
            # The contracted graph soon needs far fewer partitions than the session's shuffles use.
            num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
            max_partitions = max(max_partitions, num_partitions)
            # Use each salt twice: a hub first takes its lowest-ranked neighbour's ID, then absorbs
            # its remaining neighbours.
            leaders = materialize(
                _select_leaders(edges, salt=len(leader_mappings) // 2).coalesce(
                    num_partitions
                )
            )
            leader_mappings.append(leaders)
            contracted = edges.join(leaders.toDF("a", "x"), "a").join(
                leaders.toDF("b", "y"), "b"
            )
            edges = materialize(
                _normalize_edges(contracted.select("x", "y")).coalesce(num_partitions)
            )

        labels = leader_mappings.pop() if leader_mappings else edges
        for leaders in reversed(leader_mappings):
            joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
            labels = joined.select("node", F.coalesce("component", "leader"))
        return checkpointed(labels.toDF("node", "component").coalesce(max_partitions))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("x", "y").filter("x != y")
    return non_loop_edges.selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    ).distinct()


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    if salt == 0:
        # Callers usually link nodes to their group's minimum ID. Ordering by ID contracts these
        # star graphs in one iteration.
        candidates = edges.selectExpr("explode(array(a, b)) AS node", "a AS offer")
        return candidates.groupBy("node").agg(F.min("offer").alias("leader"))
    min_hash_node = f"if(xxhash64({salt}, a) <= xxhash64({salt}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    leader = F.expr(f"min_by(offer, struct(xxhash64({salt}, offer), offer))")
    return candidates.groupBy("node").agg(leader.alias("leader"))
