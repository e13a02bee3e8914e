"""Global ordering without funnelling rows through one task.

An unpartitioned window (``Window.orderBy``) moves every row to a single task. Instead rows are
range-partitioned on the full sort key (the key includes a unique tie-breaker, so a heavily
repeated score still spreads over many partitions) and sorted there. A row's place in its partition is
then counted off without another shuffle, and shifted by the totals of the earlier partitions. Those
totals have one row per partition, a size bounded by the partition count, and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import cut_lineage


def global_rank(df: DataFrame, order: list[Column], running_sums: dict[str, Column] | None = None,
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` and running sums (inclusive) of given columns.

    ``order`` must make rows unique (end it with a key), so the rank is a strict order.
    """
    running_sums = running_sums or {}
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition's number and, in its lowest 33 bits, the row's place in the partition.
    local = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
             .withColumn("_row", F.monotonically_increasing_id())
             .withColumns({"_pid": F.shiftright("_row", 33), "_lrank": F.col("_row").bitwiseAND((1 << 33) - 1) + 1}).drop("_row"))
    wr = Window.partitionBy("_pid").orderBy("_lrank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, value in running_sums.items():
        local = local.withColumn(f"_v_{name}", value.cast("double")) \
            .withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(wr))
    local = cut_lineage(local)

    totals = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in running_sums])
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{k}").over(prior), F.lit(0.0)).alias(f"_off_{k}") for k in running_sums])
    out = local.join(F.broadcast(offsets), "_pid", "left")
    cols = {rank_col: (F.col("_lrank") + F.col("_off_n")).cast("bigint")}
    for k in running_sums:
        cols[k] = F.col(f"_l_{k}") + F.col(f"_off_{k}")
    out = out.withColumns(cols)
    drop = ["_pid", "_lrank", "_off_n"] + [c for k in running_sums for c in (f"_v_{k}", f"_l_{k}", f"_off_{k}")]
    return out.drop(*drop)


def equal_groups(rank: Column, n_rows: int, groups: int) -> Column:
    """Group number (1-based) of a 1-based rank when ``n_rows`` rows are cut into ``groups``
    consecutive groups whose sizes differ by at most one, earlier groups larger."""
    base, rem = divmod(int(n_rows), int(groups))
    big = rem * (base + 1)
    r = rank.cast("bigint")
    first = F.floor((r - 1) / F.lit(base + 1)) + 1
    if base == 0:
        return first.cast("int")
    rest = F.lit(rem) + F.floor((r - F.lit(big) - 1) / F.lit(base)) + 1
    return F.when(r <= F.lit(big), first).otherwise(rest).cast("int")
