"""Connected components of an edge table, without a task that holds a whole component.

Alternating stars: every node hands its larger neighbours to its smallest one,
then every node hands itself and its smaller neighbours to the smallest of
them. Each step keeps what is connected and brings nodes nearer to the smallest
node of their component, until each is linked to it directly. Steps are written
to the shared folder, so a lost executor repeats one step, and adaptive
execution can split the rows of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.plans.workspace import saved


#: Links that a task writes, roughly; fewer would make many tiny files for the next step.
TASK_LINKS = 250_000


def _linked_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """For each edge (u, v), v with the smallest node that ``least`` gives for u; self-links dropped."""
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _state(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of the edges with the smallest node it can reach.

    ``edges`` has two columns of one type that can be ordered. Edges with a
    null end and edges from a node to itself are left out.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` is not null and `{b}` is not null and u <> v")
    links = saved(pairs.distinct(), "links")
    state = _state(links)
    while True:
        tasks = state[0] // TASK_LINKS + edges.sparkSession.sparkContext.defaultParallelism
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = saved(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks), "least")
        links = saved(_linked_to_least(both.where("v > u"), least).distinct().coalesce(tasks), "links")
        least = saved(links.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks), "least")
        links = saved(_linked_to_least(links, least).unionByName(least.select("u", F.col("m").alias("v"))).distinct().coalesce(tasks), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
