"""Child-parent edge tables: degrees, two- and three-edge paths, ancestors.

Joins between edges are keyed by the shared middle name. One ancestor may be
the parent of a large share of all edges, so the joins count the edges of each
name first and split the names that make too many rows for one task; see
:mod:`textmill.operators.skew`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.components import connected_components
from textmill.operators.skew import ROWS_A_TASK, HotKeys, balanced_join, key_grids
from textmill.plans.workspace import PlacedTable, saved


def node_degrees(edges: DataFrame) -> DataFrame:
    """(name, n_parents, n_children): edges with the name as child, and as parent."""
    as_child = edges.select(F.col("child").alias("name"), F.lit(1).alias("p"), F.lit(0).alias("c"))
    as_parent = edges.select(F.col("parent").alias("name"), F.lit(0).alias("p"), F.lit(1).alias("c"))
    return (
        as_child.unionByName(as_parent)
        .groupBy("name")
        .agg(F.sum("p").cast("long").alias("n_parents"), F.sum("c").cast("long").alias("n_children"))
    )


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """(child, parent, m): each distinct edge with its number of copies."""
    return edges.groupBy("child", "parent").agg(F.count(F.lit(1)).alias("m"))


def middle_hot_keys(edges: DataFrame, rows_a_task: int = ROWS_A_TASK) -> HotKeys:
    """Hot middle names for joining edges ``a.parent == b.child``.

    Computed on past edges, the result can be passed as ``hot_names`` to the
    streaming grandparent join.
    """
    counts = node_degrees(edges).select(F.col("name").alias("key"), F.col("n_children").alias("l_rows"), F.col("n_parents").alias("r_rows"))
    grids = key_grids(counts, rows_a_task)
    rows = [] if grids is None else grids.collect()
    left = [r["key"] for r in rows if r["l_parts"] >= r["r_parts"]]
    return HotKeys(left, [r["key"] for r in rows if r["l_parts"] < r["r_parts"]])


def _two_hop(edges: DataFrame, extra: tuple[str, ...], rows_a_task: int) -> DataFrame:
    def side(prefix: str) -> DataFrame:
        return edges.select(*[F.col(c).alias(prefix + c) for c in ("child", "parent", *extra)])

    return balanced_join(side("a_"), side("b_"), "a_parent", "b_child", rows_a_task)


def grandparents(edges: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """(grandchild, grandparent): one row per path of exactly two edges, repeats kept."""
    joined = _two_hop(edges, (), rows_a_task)
    return joined.select(F.col("a_child").alias("grandchild"), F.col("b_parent").alias("grandparent"))


def grandparent_path_counts(edges: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """(grandchild, grandparent, n_paths): number of two-edge paths, copies of an edge multiplying.

    Repeated edges are collapsed to a multiplicity before the join.
    """
    return _path_counts(edge_multiplicity(edges), rows_a_task)


def _path_counts(weighted: DataFrame, rows_a_task: int) -> DataFrame:
    joined = _two_hop(weighted, ("m",), rows_a_task)
    return joined.groupBy(F.col("a_child").alias("grandchild"), F.col("b_parent").alias("grandparent")).agg(
        F.sum(F.col("a_m") * F.col("b_m")).cast("long").alias("n_paths")
    )


def distinct_grandparent_pairs(edges: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """(grandchild, grandparent) once per pair joined by any two-edge path."""
    joined = _two_hop(edges.distinct(), (), rows_a_task)
    return joined.select(F.col("a_child").alias("grandchild"), F.col("b_parent").alias("grandparent")).distinct()


def great_grandparents(edges: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """(great_grandchild, great_grandparent): one row per path of exactly three edges.

    Edges are collapsed to multiplicities and placed by child, which both joins
    use; two-edge path counts are joined with the third edge, and each (pair, number of paths) is expanded back into one
    row per path at the end.
    """
    weighted = PlacedTable(edges.sparkSession, ["child"], "weighted-edges").add(edge_multiplicity(edges))
    two = saved(_path_counts(weighted, rows_a_task), "path-counts")
    two = two.select(F.col("grandchild").alias("g_child"), F.col("grandparent").alias("g_mid"), F.col("n_paths").alias("w"))
    third = weighted.select(F.col("child").alias("c_child"), F.col("parent").alias("c_parent"), F.col("m").alias("c_m"))
    joined = balanced_join(two, third, "g_mid", "c_child", rows_a_task)
    paths = joined.groupBy("g_child", "c_parent").agg(F.sum(F.col("w") * F.col("c_m")).cast("long").alias("k"))
    return paths.select(
        F.col("g_child").alias("great_grandchild"),
        F.col("c_parent").alias("great_grandparent"),
        F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))).alias("_copy"),
    ).drop("_copy")


def all_ancestors(edges: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """(name, ancestor, depth): every ancestor reachable by one or more edges, at its shortest distance.

    Breadth-first: each round joins the newest pairs with the edges and keeps
    the pairs not found before. Edges lie placed by child and found pairs by
    name and ancestor, so a round moves only its own candidates, however many
    pairs there are already. Every round is written, so lost executors
    recompute one round. The loop runs as many rounds as the longest shortest
    path and stops when a round finds nothing new, which it must since the
    pairs are finite.
    """
    spark = edges.sparkSession
    step = PlacedTable(spark, ["child"], "steps").add(edges.select("child", "parent").distinct())
    found = PlacedTable(spark, ["name", "ancestor"], "ancestors")
    pairs = found.add(step.select(F.col("child").alias("name"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")))
    depth = 1
    while not (newest := pairs.where(F.col("depth") == depth)).isEmpty():
        depth += 1
        pairs = found.add(_next_ancestors(newest, step, pairs, rows_a_task).withColumn("depth", F.lit(depth)), grouped=True)
    return pairs


def _next_ancestors(newest: DataFrame, step: DataFrame, known: DataFrame, rows_a_task: int) -> DataFrame:
    """(name, ancestor) one step beyond the newest pairs and not known yet."""
    newest = newest.select("name", F.col("ancestor").alias("via"))
    further = balanced_join(newest, step, "via", "child", rows_a_task).select("name", F.col("parent").alias("ancestor"))
    return further.distinct().join(known.select("name", "ancestor"), ["name", "ancestor"], "left_anti")


def family_groups(edges: DataFrame) -> DataFrame:
    """(name, family, n_names): every name with the lowest name that edges join it to, in either direction."""
    edges = saved(edges.select("child", "parent").distinct(), "edges")
    names = edges.select(F.col("child").alias("name")).union(edges.select("parent")).distinct()
    groups = connected_components(edges)
    named = names.join(groups, names["name"] == groups["node"], "left")
    named = saved(named.select("name", F.coalesce("component", "name").alias("family")), "families")
    return named.join(named.groupBy("family").agg(F.count(F.lit(1)).alias("n_names")), "family").select("name", "family", "n_names")


def related_parents(edges: DataFrame) -> DataFrame:
    """(child, parent_1, parent_2, distance) of every child with two parents who are related.

    Parents are related if both lead to some name, which may be one of them;
    ``distance`` is the least number of steps from both to such a name. Each
    couple is looked up once, however many children it has.
    """
    edges = saved(edges.select("child", "parent").distinct(), "edges")
    parents = F.count(F.lit(1)).alias("n"), F.min("parent").alias("parent_1"), F.max("parent").alias("parent_2")
    children = saved(edges.groupBy("child").agg(*parents).where("n = 2").drop("n"), "children")
    themselves = edges.select(F.col("parent").alias("name"), F.col("parent").alias("ancestor"), F.lit(0).alias("depth")).distinct()
    reached = saved(all_ancestors(edges).unionByName(themselves), "reached")

    def side(i: int) -> DataFrame:
        return reached.select(F.col("name").alias(f"parent_{i}"), "ancestor", F.col("depth").alias(f"depth_{i}"))

    shared = children.select("parent_1", "parent_2").distinct().join(side(1), "parent_1").join(side(2), ["parent_2", "ancestor"])
    nearest = shared.groupBy("parent_1", "parent_2").agg(F.min(F.col("depth_1") + F.col("depth_2")).alias("distance"))
    return children.join(nearest, ["parent_1", "parent_2"]).select("child", "parent_1", "parent_2", "distance")
