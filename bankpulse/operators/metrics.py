"""Named metrics: a catalogue of aggregate expressions per table, queried by any declared
dimension with an optional row filter. Each query is one grouped aggregate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(flag: str) -> Column:
    return F.avg(F.coalesce(F.col(flag), F.lit(False)).cast("double"))


# Metric name -> aggregate, per table, and the dimensions each table declares.
CATALOGUE: dict[str, dict[str, Callable[[], Column]]] = {
    "user_profile": {
        "n_signups": lambda: F.count(F.lit(1)),
        "avg_cac": lambda: F.avg("cac_eur"),
        "kyc_approval_rate": lambda: _share("is_kyc_approved"),
        "activation_rate": lambda: _share("is_activated"),
    },
    "activity_monthly": {
        "active_users": lambda: F.count_distinct(F.when(F.col("is_active"), F.col("user_id"))),
        "total_contribution_margin": lambda: F.sum("contribution_margin_eur"),
        "total_revenue": lambda: F.sum("revenue_eur"),
        "total_card_spend": lambda: F.sum("card_spend_eur"),
        "margin_per_user_month": lambda: F.avg("contribution_margin_eur"),
    },
    "kyc_attempts": {
        "n_attempts": lambda: F.count(F.lit(1)),
        "approval_rate": lambda: _share("is_kyc_approved"),
    },
    "experiment_subjects": {
        "n_subjects": lambda: F.count(F.lit(1)),
        "conversion_rate_14d": lambda: _share("conv_14d"),
        "redemption_rate": lambda: _share("redeemed"),
        "avg_margin_60d": lambda: F.avg("margin_60d_eur"),
        "total_bonus_cost": lambda: F.sum("bonus_cost_eur"),
    },
}

DIMENSIONS: dict[str, list[str]] = {
    "user_profile": ["channel", "country", "device", "age_band", "signup_date"],
    "activity_monthly": ["month", "channel", "months_since_activation"],
    "kyc_attempts": ["platform", "doc_type", "event_date", "app_version"],
    "experiment_subjects": ["variant", "channel"],
}


def query_metrics(table: str, df: DataFrame, metrics: Sequence[str] | None = None,
                  dimensions: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """The named ``metrics`` of ``table`` (all by default) grouped by declared ``dimensions``."""
    catalogue = CATALOGUE[table]
    metrics = list(metrics or catalogue)
    unknown = [d for d in dimensions if d not in DIMENSIONS[table]]
    if unknown:
        raise ValueError(f"{table} declares no dimension {unknown}")
    missing = [m for m in metrics if m not in catalogue]
    if missing:
        raise ValueError(f"{table} declares no metric {missing}")
    rows = df.filter(where) if where is not None else df
    aggs = []
    for m in metrics:
        col = catalogue[m]()
        if m.startswith("n_") or m == "active_users":
            col = col.cast("bigint")
        aggs.append(col.alias(m))
    return rows.groupBy(*dimensions).agg(*aggs)
