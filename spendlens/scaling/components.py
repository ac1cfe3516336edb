"""Connected components by randomized contraction.

In each iteration, every node points to the lowest-hash node in its neighborhood and is mapped to
the node two hops along those pointers. Edges are then rewritten to connect the mapped nodes. This
removes a constant fraction of the nodes on any graph, including long chains, so the number of
iterations is logarithmic in the graph size (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Neighborhoods are aggregated, never collected, so a high-degree
node adds no cost beyond its edges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table of ``node`` and ``component`` for every edge endpoint.

    ``edges`` has bigint columns ``a`` and ``b``. Each component is labeled with the ID of one of
    its nodes.
    """
    with scratch_scope(edges.sparkSession) as scope:
        mappings = []
        edges = materialize(edges.select("a", "b"))
        for seed in count():
            mappings.append(materialize(_compute_contraction_targets(edges, seed)))
            edges = materialize(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break

        labels = mappings.pop().toDF("node", "component")
        for mapping in reversed(mappings):
            labels = skew_join(
                mapping, labels.toDF("target", "component"), "target", "left"
            ).select("node", coalesce("component", "target").alias("component"))
        return scope.keep(labels)


def _compute_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``target`` by following lowest-hash neighbor pointers twice.

    A node counts as its own neighbor.
    """
    a_hash = xxhash64(lit(seed), "a")
    b_hash = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_hash < b_hash, col("a")).otherwise(col("b")).alias("lowest"),
        least(a_hash, b_hash).alias("rank"),
    )
    pointers = candidates.groupBy("node").agg(min_by("lowest", "rank").alias("lowest"))
    return skew_join(pointers, pointers.toDF("lowest", "target"), "lowest").select(
        "node", "target"
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "moved_a"), "a")
        .join(mapping.toDF("b", "moved_b"), "b")
        .filter(col("moved_a") != col("moved_b"))
        .select(
            least("moved_a", "moved_b").alias("a"),
            greatest("moved_a", "moved_b").alias("b"),
        )
        .distinct()
    )
