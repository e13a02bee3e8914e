"""Staged copies laid out for the jobs that read them: money tables by month, user tables in buckets by user.

A filter on the month column then reads only the folders of these months, and joins or groupings by user among the
bucketed tables need no shuffle. Money tables have no buckets: a single user may hold a large share of the card
transactions, which would all fall into one bucket.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame

MONTH_COLUMN = {"card_transactions": "txn_month", "topups": "topup_month", "incentive_payouts": "payout_month"}
USER_TABLES = ["users", "funnel_events", "subscriptions", "experiment_assignments"]


def write_staged(df: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write the staged table ``name`` to ``path``, replacing an earlier copy, and return the stored rows.

    The number of buckets, by default that of shuffle partitions, must be the same for tables that are to be
    joined without a shuffle. The table is also entered in the session's catalogue, which knows its buckets.
    """
    spark = df.sparkSession
    if name in MONTH_COLUMN:
        writer = df.hint("rebalance", MONTH_COLUMN[name]).write.partitionBy(MONTH_COLUMN[name])
    elif name in USER_TABLES:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
    else:
        writer = df.coalesce(1).write
    table = f"staged_{name}_{zlib.crc32(path.encode()):08x}"
    writer.format("parquet").mode("overwrite").option("path", path).saveAsTable(table)
    return spark.table(table).select(*df.columns)
