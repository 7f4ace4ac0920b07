"""Global positions 1..N over a sorted table without funnelling rows into one task.

A window over the whole table (``row_number().over(Window.orderBy(...))``)
plans a single-partition exchange. Instead:

1. range-partition the (distinct) keys and sort each partition;
2. checkpoint that layout, so partition ids and in-partition order are fixed
   even if an executor is lost and a stage re-runs (the range bounds are
   sampled, so recomputing them could move rows);
3. count (or sum weights) per partition; only these per-partition totals reach
   the driver, one number per partition, and become literal offsets;
4. position = offset of the partition + rank inside the partition.

For a multiset of values, reduce it first to (value, count) so a hot value is
one row, number those with weights, then expand every value back into its
positions in chunks of a fixed size laid out by position, so no task ever
holds more than ``rows_per_partition`` positions and the output partitions
come in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.plans.workspace import checkpointed

PART = "_part"


def _range_layout(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, checkpointed.

    Without ``num_partitions`` the count follows ``spark.sql.shuffle.partitions``
    and adaptive execution may merge neighbouring ranges by size, which keeps
    the order.
    """
    if num_partitions:
        laid = df.repartitionByRange(num_partitions, *order)
    else:
        laid = df.repartitionByRange(*order)
    return checkpointed(laid.sortWithinPartitions(*order))


def _offsets(totals: dict[int, int], n_parts: int) -> list[int]:
    out, run = [], 0
    for p in range(n_parts):
        out.append(run)
        run += totals.get(p, 0)
    return out


def _offset_of_partition(offsets: list[int]) -> Column:
    arr = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array(F.lit(0).cast("long"))
    return F.element_at(arr, F.spark_partition_id() + 1)


def dense_positions(df: DataFrame, order: list[Column], pos_col: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..N in ``order``; the rows must be distinct in ``order``.

    ``order`` may mix ascending and descending sort expressions.
    """
    laid = _range_layout(df, order, num_partitions)
    n_parts = laid.rdd.getNumPartitions()
    totals = {r[0]: r[1] for r in laid.groupBy(F.spark_partition_id()).count().collect()}
    offsets = _offsets(totals, n_parts)
    # monotonically_increasing_id holds the partition id in its upper 31 bits
    # and the record number within the partition in the lower 33 bits.
    in_part = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return laid.withColumn(pos_col, _offset_of_partition(offsets) + in_part + F.lit(1))


def weighted_positions(
    df: DataFrame,
    order: list[Column],
    weight: str,
    first_col: str = "first_pos",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """For distinct keys with positive integer weights, the first of the
    ``weight`` consecutive positions each key takes in ``order``.

    Returns the frame with ``first_col`` added and the total weight N.
    """
    laid = _range_layout(df, order, num_partitions)
    n_parts = laid.rdd.getNumPartitions()
    totals = {
        r[0]: int(r[1] or 0)
        for r in laid.groupBy(F.spark_partition_id()).agg(F.sum(weight)).collect()
    }
    offsets = _offsets(totals, n_parts)
    tagged = laid.withColumn(PART, F.spark_partition_id()).withColumn("_offset", _offset_of_partition(offsets))
    running = F.sum(weight).over(
        Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = tagged.withColumn(first_col, F.col("_offset") + running - F.col(weight) + F.lit(1)).drop(PART, "_offset")
    return out, sum(totals.values())


def expand_positions(
    df: DataFrame,
    first_col: str,
    weight: str,
    total: int,
    pos_col: str = "pos",
    rows_per_partition: int | None = None,
    max_partitions: int = 50_000,
    chunk: int = 1 << 20,
) -> DataFrame:
    """Turn each row holding ``weight`` positions from ``first_col`` into one row per position.

    Position ranges are cut at multiples of ``chunk`` (so no generated array
    holds more than ``chunk`` positions) and chunks are grouped into output
    partitions of ``rows_per_partition`` positions: output partition k holds
    exactly positions k*R+1 .. (k+1)*R in ascending order. Only the cut ranges
    are shuffled, never the expanded rows. By default R is 2**20, raised as
    needed to keep at most ``max_partitions`` partitions.
    """
    c = int(chunk)
    if rows_per_partition is None:
        rows_per_partition = max(c, -(-int(total) // max_partitions))
    r = int(rows_per_partition)
    if r % c:
        c = r if r < c else c
        r = -(-r // c) * c
    first = F.col(first_col)
    last = first + F.col(weight) - F.lit(1)
    piece = F.col("_piece")
    cut = df.withColumn(
        "_piece",
        F.explode(F.sequence(F.floor((first - 1) / c).cast("long"), F.floor((last - 1) / c).cast("long"))),
    )
    cut = cut.withColumn("_lo", F.greatest(first, piece * c + 1)).withColumn("_hi", F.least(last, (piece + 1) * c))
    n_parts = max(1, -(-int(total) // r))
    part = F.floor((F.col("_lo") - 1) / r).cast("int")
    laid = cut.repartitionById(n_parts, part).sortWithinPartitions("_lo")
    keep = [col for col in df.columns if col not in (first_col, weight)]
    return laid.select(*keep, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias(pos_col))
