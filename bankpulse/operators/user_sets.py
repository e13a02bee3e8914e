"""Exact numbers of active users for any grouping of the ledger, from one stored table of user sets.

A number of distinct users can't be added up over months or channels, but sets of users can be united. Users who were
ever active are numbered, with few gaps, and each group of the stored table holds its users as bitmaps of 32,768
numbers each. Groups are then merged by a bitwise or, whatever the number of ledger rows behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .metrics import DIMENSIONS

SUMS = {"total_contribution_margin": "contribution_margin_eur", "total_revenue": "revenue_eur", "total_card_spend": "card_spend_eur"}


def activity_sets(ledger: DataFrame) -> DataFrame:
    """Per month, channel and tenure: bitmaps of the active users, ledger sums and rows.

    A group has one row per part of the user numbers, which holds the sums of these users; they add up over the
    parts. Rows of users who were never active form a part of their own, without a bitmap.
    """
    users = ledger.where("is_active and user_id is not null").select("user_id").distinct()
    # Numbers count up within each partition, so only its last bitmap may be sparse; stored, as they depend on the order of rows.
    numbers = cut_lineage(users.withColumn("number", F.monotonically_increasing_id()))
    numbers = numbers.select("user_id", F.shiftright("number", 15).alias("part"), F.col("number").bitwiseAND((1 << 15) - 1).alias("place"))
    return (ledger.join(numbers, "user_id", "left").groupBy(*DIMENSIONS["activity_monthly"], "part")
            .agg(F.bitmap_construct_agg(F.when(F.col("is_active"), F.col("place"))).alias("users"),
                 *[F.sum(c).alias(name) for name, c in SUMS.items()], F.count(F.lit(1)).alias("n_rows")))


def activity_metrics(sets: DataFrame, dimensions: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """The ledger's named metrics by any of the stored dimensions, for groups that meet ``where``."""
    unknown = [d for d in dimensions if d not in DIMENSIONS["activity_monthly"]]
    if unknown:
        raise ValueError(f"activity_monthly declares no dimension {unknown}")
    rows = sets if where is None else sets.where(where)
    parts = rows.groupBy(*dimensions, "part").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("active_users"),
                                                  *[F.sum(c).alias(c) for c in [*SUMS, "n_rows"]])
    return (parts.groupBy(*dimensions).agg(*[F.sum(c).alias(c) for c in ["active_users", *SUMS, "n_rows"]])
            .select(*dimensions, "active_users", *SUMS, (F.col("total_contribution_margin") / F.col("n_rows")).alias("margin_per_user_month")))
