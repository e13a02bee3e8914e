"""Retention and unit-economics jobs over the warehouse marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import long_form
from ..operators import ledger, retention as R
from ..session import shared_dir
from ..sources.tables import export_series
from .warehouse import Warehouse

# Last fully observed month of the data, and the analysis defaults.
END_MONTH = "2026-05-01"
MIN_COHORT, MAX_K, HORIZON, MARGIN_MAX_K = 200, 24, 36, 29


class Economics:
    """Retention and unit-economics tables derived from one warehouse."""

    def __init__(self, wh: Warehouse, end_month: str = END_MONTH, min_cohort: int = MIN_COHORT):
        self.wh, self.end_month, self.min_cohort = wh, end_month, min_cohort
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def triangle(self) -> DataFrame:
        return self._get("triangle", lambda: R.retention_triangle(self.wh.user_profile, self.wh.activity_monthly,
                                                                  self.end_month))

    @property
    def curve(self) -> DataFrame:
        return self._get("curve", lambda: R.retention_curve(self.triangle, self.min_cohort, MAX_K))

    @property
    def churn(self) -> DataFrame:
        return self._get("churn", lambda: R.churn_fit(self.curve))

    @property
    def heatmap(self) -> DataFrame:
        return self._get("heatmap", lambda: R.cohort_heatmap(self.triangle, self.min_cohort, MAX_K))

    @property
    def margins(self) -> DataFrame:
        return self._get("margins", lambda: R.margin_by_tenure(self.wh.user_profile, self.wh.activity_monthly,
                                                               self.wh.raw("channel_costs"), self.end_month,
                                                               MARGIN_MAX_K))

    @property
    def cpa(self) -> DataFrame:
        return self._get("cpa", lambda: R.cost_per_activation(self.wh.user_profile))

    @property
    def ltv(self) -> DataFrame:
        return self._get("ltv", lambda: R.project_ltv(self.margins, MAX_K, HORIZON))

    @property
    def payback(self) -> DataFrame:
        return self._get("payback", lambda: R.payback(self.ltv, self.cpa))

    @property
    def blended(self) -> DataFrame:
        return self._get("blended", lambda: R.blended_margin(self.margins, 12))

    @property
    def channel_ltv(self) -> DataFrame:
        """One row per channel: its 36-month value."""
        return self.ltv.groupBy("channel").agg(F.max("ltv_36m_eur").alias("ltv36_eur"))


def retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention triangle per activation month, channel and months since activation."""
    return Warehouse(spark, source_dir).stored("retention_cohorts", lambda wh: Economics(wh).triangle)


def unit_economics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin per channel and tenure over all activated users observable at that tenure."""
    return Warehouse(spark, source_dir).stored("unit_economics", lambda wh: Economics(wh).margins)


def retention_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort-size-weighted retention by channel and tenure above the cohort-size floor."""
    return Economics(Warehouse(spark, source_dir)).curve


def churn_fit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly survival and churn per channel from a log-linear fit of the retention curve."""
    return Economics(Warehouse(spark, source_dir)).churn


def cohort_heatmap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by activation cohort and tenure, pooled over channels."""
    return Economics(Warehouse(spark, source_dir)).heatmap


def cost_per_activation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition cost per activated user per channel."""
    return Economics(Warehouse(spark, source_dir)).cpa


def ltv_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative margin per activated user to 24 months plus a fitted tail to 36 months."""
    return Economics(Warehouse(spark, source_dir)).ltv


def payback_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First tenure month at which cumulative margin repays the cost per activation."""
    return Economics(Warehouse(spark, source_dir)).payback


def blended_margin_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected twelve-month margin per activated user, pooled over channels."""
    return Economics(Warehouse(spark, source_dir)).blended


def arpu_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average revenue per active user-month, per channel and overall."""
    return ledger.arpu(Warehouse(spark, source_dir).activity_monthly)


def arpu_cross_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per user-month rebuilt from raw card transactions and subscriptions."""
    wh = Warehouse(spark, source_dir)
    return ledger.arpu_from_facts(wh.raw("card_transactions"), wh.raw("subscriptions"))


def anchored_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share spending three and nine months after their own first card transaction, per channel."""
    wh = Warehouse(spark, source_dir)
    return R.anchored_retention(wh.raw("card_transactions"), wh.raw("users"))


def dashboard_export_job(spark: SparkSession, source_dir: str, path: str | None = None,
                         eco: Economics | None = None) -> DataFrame:
    """Retention series per (channel, cohort label), written as one JSON document per channel."""
    eco = eco or Economics(Warehouse(spark, source_dir))
    tri = eco.triangle.withColumn(
        "label", F.date_format("activation_month", "yyyy-MM"))
    nested = export_series(tri, ["channel", "label"], "channel", R.K, ["retention", "cohort_size"],
                           path or shared_dir(spark, "dashboard"))
    return nested.select("channel", "label", F.col(R.K).alias("ks"), "retention",
                         F.col("cohort_size").alias("sizes"))


def retention_curve_filled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by channel and tenure with cohorts without active users in the denominator."""
    eco = Economics(Warehouse(spark, source_dir))
    return R.retention_curve_filled(eco.triangle, R.cohort_sizes(eco.wh.user_profile, "channel"), eco.min_cohort, MAX_K, eco.end_month)


def retention_economics_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run in long form: retention curves, churn fits, cohort heatmap, cost per activation,
    projected lifetime value, payback and revenue per active month."""
    wh = Warehouse(spark, source_dir)
    wh.persisted("user_profile")
    wh.persisted("activity_monthly")
    eco = Economics(wh)
    parts = [
        long_form(eco.curve, "retention_curve", ["channel", "k"]),
        long_form(eco.churn, "churn_fit", ["channel"]),
        long_form(eco.heatmap, "cohort_heatmap", [c for c, kind in eco.heatmap.dtypes if kind in ("date", "string")] + ["k"]),
        long_form(eco.cpa, "cost_per_activation", ["channel"]),
        long_form(eco.ltv, "ltv_projection", ["channel", "k"]),
        long_form(eco.payback, "payback", ["channel"]),
        long_form(ledger.arpu(wh.activity_monthly), "arpu", ["channel"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def acquisition_profit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost, margin to date and break-even month of each month's sign-ups per channel."""
    wh = Warehouse(spark, source_dir)
    return R.acquisition_profit(wh.user_profile, wh.activity_monthly, wh.raw("channel_costs"), END_MONTH)
