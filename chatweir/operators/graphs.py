"""Connected components and PageRank, as joins and partial aggregations over edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from chatweir.operators.joins import (
    join_salted,
    choose_join_strategy,
    salt_column,
    estimate_total_bytes,
    with_group_totals,
)
from chatweir.session import (
    materialize,
    materialize_as_table,
    materialize_with_aggregates,
    scratch_tables,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another node in the two-column ``edges``.

    A component's id is its smallest node. Each pass contracts every node into the one with the lowest
    hash among itself and its neighbors. Two passes with the same hash seed collapse a star of any size.
    The seed then changes, so that any graph shrinks by a constant factor in expectation, including long
    chains (Bögeholz et al., 2020). The edges of high-degree nodes are salted across many tasks.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        leader_mappings = []
        edges = checkpoint(_symmetrize_edges(edges))
        while not edges.isEmpty():
            leader_mappings.append(
                checkpoint(_select_leaders(edges, seed=len(leader_mappings) // 2))
            )
            edges = checkpoint(
                _symmetrize_edges(_contract_edges(edges, leader_mappings[-1]))
            )
        if not leader_mappings:
            return edges.toDF("node", "component").limit(0)

        roots = leader_mappings.pop().select("node", "leader")
        for leaders in reversed(leader_mappings):
            joined = join_salted(
                leaders, roots.toDF("leader", "root"), ["leader"], "node", "left"
            )
            roots = joined.select("node", coalesce("root", "leader").alias("leader"))
        components = with_group_totals(
            checkpoint(roots),
            ["leader"],
            [F.min("node").alias("component")],
            salt_by="node",
        )
        return materialize_as_table(components.select("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each remaining edge once in each direction."""
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return (
        non_loop_edges.select(stack(lit(2), "a", "b", "b", "a"))
        .toDF("node", "other")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``leader`` that each node merges into, and the ``salts`` of the node's neighbors."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("end"))
        for endpoint in ("node", "other")
    ]
    return (
        edges.select("*", salt_column("other"))
        .groupBy("node")
        .agg(
            F.min(least(*hashed_endpoints))["end"].alias("leader"),
            collect_set("_salt").alias("salts"),
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return each edge in one direction, with both endpoints replaced by their leaders."""
    leaders = leaders.select("node", "leader", explode("salts").alias("_salt"))
    canonical_edges = edges.filter(col("node") < col("other")).select(
        "*", salt_column("other")
    )
    half_contracted = canonical_edges.join(leaders, ["node", "_salt"]).select(
        "other", salt_column("node"), "leader"
    )
    return (
        half_contracted.toDF("node", "_salt", "moved")
        .join(leaders, ["node", "_salt"])
        .select("moved", "leader")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``(node, score)`` for one-column ``nodes`` and ``(source, target, weight)`` edges.

    Rank mass lost to damping or held by dangling nodes is redistributed uniformly. That term is the
    same for every node, so only the incoming edge contributions are stored between iterations.
    """
    contributions = nodes.toDF("node").withColumn("flow", lit(0.0))
    contributions, node_count, size_bytes = materialize_with_aggregates(
        contributions, count("*"), estimate_total_bytes(contributions)
    )
    if not node_count:
        return contributions.toDF("node", "score")
    total_weight = F.sum("weight").alias("total")
    edges = with_group_totals(
        edges.toDF("node", "target", "weight"),
        ["node"],
        [total_weight],
        salt_by="target",
    )
    transitions = edges.select(
        "node", "target", (damping * col("weight") / col("total")).alias("share")
    )
    # Zero-weight self-loops preserve the rows of nodes with no incoming edges.
    links = materialize(
        transitions.union(contributions.select("node", "node", lit(0.0)))
    )

    use_broadcast = choose_join_strategy(nodes.sparkSession, size_bytes) == "broadcast"
    score = lit(1 / node_count)
    for _ in range(iterations):
        joined = (
            links.join(broadcast(contributions), "node")
            if use_broadcast
            else join_salted(links, contributions, ["node"], "target")
        )
        incoming = (
            joined.groupBy("target")
            .agg(F.sum(score * col("share")))
            .toDF("node", "flow")
        )
        contributions, total_contribution = materialize_with_aggregates(
            incoming, F.sum("flow")
        )
        score = col("flow") + (1 - total_contribution) / node_count
    return contributions.select("node", score.alias("score"))
