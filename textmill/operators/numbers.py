"""Integer operators: keyed sums, equal-width range shards, global numbering.

Values are signed 32-bit; sums and positions are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.operators.numbering import dense_positions, expand_positions, weighted_positions

# Default shard layout: n equal-width ranges up to the largest expected value.
DEFAULT_SHARDS = 8
DEFAULT_MAX_VALUE = 65223


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """(key, total): exact 64-bit sum of the values of each key (nulls skipped).

    Spark adds the partial sums of each task before the shuffle, the combiner
    of a MapReduce sum.
    """
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(total))


def range_width(n: int, max_value: int) -> int:
    return max_value // n + 1


def range_bucket(value: Column | str, n: int = DEFAULT_SHARDS, max_value: int = DEFAULT_MAX_VALUE) -> Column:
    """Equal-width range of a value: ``value div width`` floored, clamped to 0..n-1."""
    v = F.col(value) if isinstance(value, str) else value
    width = range_width(n, max_value)
    raw = F.floor(v.cast("long") / F.lit(width))
    return F.least(F.lit(n - 1), F.greatest(F.lit(0), raw)).cast("int")


def range_bucket_counts(values: DataFrame, n: int = DEFAULT_SHARDS, max_value: int = DEFAULT_MAX_VALUE) -> DataFrame:
    """(bucket, n_values) for every bucket 0..n-1, empty buckets included."""
    counts = values.groupBy(range_bucket("value", n, max_value).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_values")
    )
    domain = values.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"))
    return domain.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values")
    )


def range_partition(
    values: DataFrame,
    n: int = DEFAULT_SHARDS,
    max_value: int = DEFAULT_MAX_VALUE,
    num_partitions: int | None = None,
) -> DataFrame:
    """(value, bucket) laid out in range order: partitions cover ascending value
    ranges, each sorted by value, so every bucket is a contiguous run.

    The layout does not use one task per bucket or per value: the range key
    ends with the row's position in the scan, so a bucket holding most rows
    (everything above ``max_value``) or a single value repeated a third of
    all rows spreads over several partitions. Writing it with
    ``partitionBy("bucket")`` gives one folder per shard whose part files are
    in value order.
    """
    with_bucket = values.select(
        "value",
        range_bucket("value", n, max_value).alias("bucket"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    keys = ("bucket", "value", "_seq")
    ranged = with_bucket.repartitionByRange(num_partitions, *keys) if num_partitions else with_bucket.repartitionByRange(*keys)
    laid = ranged.sortWithinPartitions("bucket", "value")
    return laid.select("value", "bucket")


def value_counts(values: DataFrame) -> DataFrame:
    """(value, cnt) over the non-null values; a hot value becomes one row."""
    return values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("cnt"))


def numbered_sort(values: DataFrame, rows_per_partition: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """(pos, value): every value numbered 1..N in ascending order, ties on consecutive positions.

    Partition k of the result holds positions k*R+1 .. (k+1)*R in order, so
    writing it gives part files in position order (R defaults to 2**20, raised
    to keep the partition count bounded).
    """
    weighted, total = weighted_positions(
        value_counts(values), [F.col("value").asc()], "cnt", num_partitions=num_partitions
    )
    return expand_positions(weighted, "first_pos", "cnt", total, rows_per_partition=rows_per_partition).select(
        "pos", "value"
    )


def range_sharded_sort(
    values: DataFrame,
    n: int = DEFAULT_SHARDS,
    max_value: int = DEFAULT_MAX_VALUE,
    rows_per_partition: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """(bucket, pos, value): the numbered sort with each value's equal-width shard."""
    numbered = numbered_sort(values, rows_per_partition, num_partitions)
    return numbered.select(range_bucket("value", n, max_value).alias("bucket"), "pos", "value")


def numbered_distinct_values(values: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """(value, pos): the distinct values numbered 1..D ascending."""
    distinct = values.where(F.col("value").isNotNull()).select("value").distinct()
    return dense_positions(distinct, [F.col("value").asc()], num_partitions=num_partitions).select("value", "pos")
