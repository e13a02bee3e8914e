"""Monthly activity ledger, tenure and contribution margin.

One row per (user, month) found in any of the four money sources. Instead of three full outer
joins, the sources are projected onto one measure layout, unioned, and reduced by a single
``groupBy`` with map-side partial aggregation; card transactions are first de-duplicated on
``txn_id`` (a balanced exchange even when one user holds a large share of the rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import months_between_calendar, month_start


@dataclass(frozen=True)
class Rates:
    """Revenue and cost rates of the unit-economics model."""

    interchange: float = 0.002   # share of card spend
    fx_fee: float = 0.007        # share of FX card spend
    other_fees: float = 0.35     # per active month
    variable_cost: float = 0.45  # per active month


DEFAULT_RATES = Rates()

MEASURES = ["n_card_txns", "card_spend_eur", "fx_spend_eur", "n_topups", "topup_volume_eur",
            "subscription_eur", "bonus_cost_eur"]


def _measure_rows(df: DataFrame, month_col, **values) -> DataFrame:
    cols = [F.col("user_id"), month_start(month_col).alias("month")]
    for m in MEASURES:
        v = values.get(m)
        cols.append((v if v is not None else F.lit(0)).cast("bigint" if m.startswith("n_") else "double").alias(m))
    cols.append((values.get("plan") if values.get("plan") is not None else F.lit(None).cast("string")).alias("plan"))
    return df.select(*cols)


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """Card transactions with repeated ``txn_id`` rows (identical copies) kept once."""
    return txns.dropDuplicates(["txn_id"])


def activity_ledger(txns: DataFrame, topups: DataFrame, subs: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per (user, month): card count, spend, FX spend, top-ups, subscription fees, plan, bonuses.

    Missing measures are 0 and plan is NULL; two subscription rows in one month add their fees and
    keep the greatest plan.
    """
    card = _measure_rows(dedupe_transactions(txns).select("user_id", "txn_ts", "amount_eur", "is_fx"),
                         F.col("txn_ts"), n_card_txns=F.lit(1), card_spend_eur=F.col("amount_eur"),
                         fx_spend_eur=F.when(F.col("is_fx"), F.col("amount_eur")).otherwise(F.lit(0.0)))
    top = _measure_rows(topups, F.col("topup_ts"), n_topups=F.lit(1), topup_volume_eur=F.col("amount_eur"))
    sub = _measure_rows(subs, F.col("month"), subscription_eur=F.col("mrr_eur"), plan=F.col("plan"))
    pay = _measure_rows(payouts, F.col("payout_ts"), bonus_cost_eur=F.col("amount_eur"))
    rows = card.unionByName(top).unionByName(sub).unionByName(pay)
    return rows.groupBy("user_id", "month").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.max("plan").alias("plan"))


def with_tenure(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``is_active`` (card transaction or top-up), channel, activation month and tenure.

    Tenure is calendar months from activation, negative before it and NULL if never activated.
    """
    ctx = profile.select("user_id", "channel", "activation_month")
    out = ledger.join(ctx, "user_id", "left")
    return out.withColumns({
        "is_active": (F.col("n_card_txns") > 0) | (F.col("n_topups") > 0),
        "months_since_activation": months_between_calendar(F.col("month"), F.col("activation_month")),
    })


def contribution_margin(ledger: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Revenue components, variable cost and contribution margin per ledger row."""
    active = F.col("is_active")
    out = ledger.withColumns({
        "interchange_rev_eur": F.lit(rates.interchange) * F.col("card_spend_eur"),
        "fx_rev_eur": F.lit(rates.fx_fee) * F.col("fx_spend_eur"),
        "other_fees_eur": F.when(active, F.lit(rates.other_fees)).otherwise(F.lit(0.0)),
        "variable_cost_eur": F.when(active, F.lit(rates.variable_cost)).otherwise(F.lit(0.0)),
    })
    out = out.withColumn("revenue_eur", F.col("interchange_rev_eur") + F.col("fx_rev_eur")
                         + F.col("other_fees_eur") + F.col("subscription_eur"))
    return out.withColumn("contribution_margin_eur",
                          F.col("revenue_eur") - F.col("variable_cost_eur") - F.col("bonus_cost_eur"))


LEDGER_COLUMNS = ["user_id", "month", "n_card_txns", "card_spend_eur", "fx_spend_eur", "n_topups",
                  "topup_volume_eur", "plan", "subscription_eur", "bonus_cost_eur", "is_active", "channel",
                  "activation_month", "months_since_activation", "interchange_rev_eur", "fx_rev_eur",
                  "other_fees_eur", "revenue_eur", "variable_cost_eur", "contribution_margin_eur"]


def activity_monthly(txns: DataFrame, topups: DataFrame, subs: DataFrame, payouts: DataFrame,
                     profile: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """The full monthly ledger: measures, activity flag, tenure, revenue and margin."""
    ledger = with_tenure(activity_ledger(txns, topups, subs, payouts), profile)
    return contribution_margin(ledger, rates).select(*LEDGER_COLUMNS)


def arpu(ledger: DataFrame, all_label: str = "ALL") -> DataFrame:
    """Mean revenue over active user-months, per channel plus one pooled row."""
    act = ledger.filter(F.col("is_active"))
    per = act.groupBy("channel").agg(F.count(F.lit(1)).alias("n_user_months"), F.avg("revenue_eur").alias("arpu_eur"))
    pooled = act.agg(F.count(F.lit(1)).alias("n_user_months"), F.avg("revenue_eur").alias("arpu_eur")) \
        .select(F.lit(all_label).alias("channel"), "n_user_months", "arpu_eur")
    return per.unionByName(pooled)


def arpu_from_facts(txns: DataFrame, subs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Back-of-envelope revenue per user-month from raw card transactions and subscriptions.

    Card months carry 0.002 spend + 0.007 FX + the active fee; subscription rows are matched by a
    full join on (month, user), so two subscription rows in a month give two matched rows.
    """
    card = (dedupe_transactions(txns)
            .groupBy(month_start("txn_ts").alias("month"), "user_id")
            .agg((F.lit(rates.interchange) * F.sum("amount_eur")
                  + F.lit(rates.fx_fee) * F.sum(F.when(F.col("is_fx"), F.col("amount_eur")).otherwise(0.0))
                  + F.lit(rates.other_fees)).alias("rev")))
    sub = subs.select(month_start("month").alias("month"), "user_id", "mrr_eur")
    matched = card.join(sub, ["month", "user_id"], "full")
    total = F.coalesce(F.col("rev"), F.lit(0.0)) + F.coalesce(F.col("mrr_eur"), F.lit(0.0))
    return matched.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(total).alias("arpu_eur"))
