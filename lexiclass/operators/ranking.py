"""Ranks, positions and running totals that stay parallel on skewed input.

A window partitioned only by a class would put a whole class (possibly a third
of the corpus) into one task. These helpers split the order into buckets that
respect it, count each bucket, turn the counts into offsets on a small table
and finish with windows inside (group, bucket), so no task sees more than one
bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def bucketed_rank(df: DataFrame, group_cols: Sequence[str], bucket: Column,
                  order: Sequence[Column], rank_col: str = "rank",
                  small_groups: bool = True) -> DataFrame:
    """Add a 1-based ``rank_col`` within each group in the given order.

    ``bucket`` must be non-decreasing along ``order`` within a group (for
    example the leading digits of the hash being ordered on). When the number
    of groups is bounded (``small_groups``) the offset table holds at most
    groups x buckets rows and is broadcast; otherwise it is joined normally.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = (Window.partitionBy(*_cols(group_cols)) if group_cols else Window.partitionBy())
    before = before.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).cast("bigint")
    ).drop("_bucket_rows")
    if small_groups:
        offsets = F.broadcast(offsets)
    joined = keyed.join(offsets, [*group_cols, "_bucket"])
    inside = Window.partitionBy(*_cols(group_cols), F.col("_bucket")).orderBy(*order)
    return (joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
            .drop("_bucket", "_offset"))


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                     start: int = 1) -> DataFrame:
    """Number rows consecutively in a global sort order.

    The sort is range-partitioned by Spark; each row's index inside its
    partition comes from ``monotonically_increasing_id`` and the partition
    offsets from a table with one row per partition. The sorted rows are
    checkpointed first so both passes see the same partitions, also when an
    executor is lost and work is recomputed.
    """
    spark = df.sparkSession
    from lexiclass.session import checkpoint_dir

    checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    index = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.join(F.broadcast(offsets.drop("_rows")), part == F.col("_part"))
            .withColumn(position_col, (F.col("_offset") + index + F.lit(start)).cast("bigint"))
            .drop("_row_id", "_part", "_offset"))


def running_totals(df: DataFrame, group_cols: Sequence[str], bucket: Column, order: Sequence[Column],
                   value_cols: Sequence[str], prefix: str = "cum_",
                   small_groups: bool = True) -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order`` within groups.

    ``bucket`` must be non-decreasing along ``order``. Bucket totals become
    offsets on a small table; the running sum inside a bucket is a window over
    (group, bucket).
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = (Window.partitionBy(*_cols(group_cols)) if group_cols else Window.partitionBy())
    before = before.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    if small_groups:
        offsets = F.broadcast(offsets)
    joined = keyed.join(offsets, [*group_cols, "_bucket"])
    inside = (Window.partitionBy(*_cols(group_cols), F.col("_bucket")).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for v in value_cols:
        out = out.withColumn(prefix + v, F.col(f"_off_{v}") + F.sum(v).over(inside))
    return out.drop("_bucket", *[f"_off_{v}" for v in value_cols])


def next_in_order(df: DataFrame, group_cols: Sequence[str], bucket: Column, order: Sequence[Column],
                  value_cols: Sequence[str], prefix: str = "next_",
                  small_groups: bool = True) -> DataFrame:
    """Add the values of the following row in ``order`` within each group.

    Inside a bucket this is ``lead``; the last row of a bucket takes the
    first row of the next non-empty bucket, found on the small table of
    bucket heads. The last row of a group gets nulls.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*_cols(group_cols), F.col("_bucket")).orderBy(*order)
    with_pos = keyed.withColumn("_pos", F.row_number().over(first))
    for v in value_cols:
        with_pos = with_pos.withColumn(f"_lead_{v}", F.lead(v).over(first))
    heads = with_pos.filter(F.col("_pos") == 1).select(
        *group_cols, "_bucket", *[F.col(v).alias(f"_head_{v}") for v in value_cols])
    after = (Window.partitionBy(*_cols(group_cols)) if group_cols else Window.partitionBy()).orderBy("_bucket")
    nxt = heads.select(*group_cols, "_bucket",
                       *[F.lead(f"_head_{v}").over(after).alias(f"_nb_{v}") for v in value_cols])
    if small_groups:
        nxt = F.broadcast(nxt)
    joined = with_pos.join(nxt, [*group_cols, "_bucket"])
    for v in value_cols:
        joined = joined.withColumn(prefix + v, F.coalesce(F.col(f"_lead_{v}"), F.col(f"_nb_{v}")))
    # A null lead inside a bucket means the row is the bucket's last one; a
    # real null value would be indistinguishable, so value columns must be
    # non-null.
    return joined.drop("_bucket", "_pos", *[f"_lead_{v}" for v in value_cols],
                       *[f"_nb_{v}" for v in value_cols])


def in_value_buckets(df: DataFrame, group_cols: Sequence[str], value_col: str, buckets: int = 256,
                     bucket_col: str = "bucket") -> DataFrame:
    """Add ``bucket_col``, which rises as ``value_col`` falls within each group.

    The edges are approximate quantiles of each group's rows, so buckets hold
    about equally many rows however closely the values are packed. Rows with
    equal values share a bucket; callers with many of those group them first.
    The result is checkpointed, because approximate quantiles may differ between
    two runs of the same plan.
    """
    from lexiclass.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    shares = [k / buckets for k in range(1, buckets)]
    edges = df.groupBy(*group_cols).agg(F.array_distinct(F.percentile_approx(value_col, shares, 20 * buckets)).alias("_edges"))
    value = F.col(value_col)
    bucket = F.size(F.filter("_edges", lambda edge: edge > value))
    return df.join(edges, list(group_cols)).withColumn(bucket_col, bucket).drop("_edges").checkpoint(eager=True)
