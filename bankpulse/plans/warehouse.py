"""The warehouse build: raw tables under declared schemas, the stage table, marts and exports.

``Warehouse`` binds the operators to one folder of raw tables and builds each mart lazily, once
per instance, as a Spark plan (nothing is collected). The functions at the bottom are the named
jobs; each takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import funnel, ledger, subjects
from ..session import configure, shared_dir
from ..sources.staged import write_staged
from ..sources.tables import RAW_TABLES, SCHEMAS, read_table, stage, write_table


class Warehouse:
    """Raw tables of one source folder and the marts derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str, rates: ledger.Rates = ledger.DEFAULT_RATES,
                 table_dir: str | None = None):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.rates = rates
        self.table_dir = table_dir
        self._raw: dict[str, DataFrame] = {}
        self._written: dict[str, DataFrame] = {}
        self.rules: dict[str, dict[str, Column]] = {}  # per table: what a row must not be, by the rule's name
        self.broken: dict[str, int] = {}               # rows that broke each rule, counted while tables were written

    def watched(self, name: str, df: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write a table and count the rows that break its rules in the same pass.

        Rows of a repeated task may count twice, so a count of 0 is exact and others are at least the true one.
        """
        rules = self.rules.get(name)
        if not rules:
            return write(df)
        seen = Observation()
        stored = write(df.observe(seen, *[F.count_if(rule).alias(rule_name) for rule_name, rule in rules.items()]))
        self.broken |= seen.get
        return stored

    def raw(self, name: str) -> DataFrame:
        """A raw table read under its declared schema (schema drift fails here)."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.source_dir, name, SCHEMAS[name])
        return self._raw[name]

    def persisted(self, name: str) -> DataFrame:
        """A mart written once and read back; marts built from it later read the written copy too."""
        if name not in self._written:
            self.__dict__[name] = self.stored(name, lambda wh: getattr(wh, name))
        return self._written[name]

    def stored(self, name: str, build: Callable[[Warehouse], DataFrame]) -> DataFrame:
        """Write the table that ``build`` makes, replacing an earlier one, and return the stored rows.

        Tables go to ``table_dir``, by default a fresh folder for each run under the shared checkpoint folder.
        """
        path = f"{self.table_dir}/{name}" if self.table_dir else shared_dir(self.spark, name)
        self._written[name] = self.watched(name, build(self), lambda df: self.spark.read.parquet(write_table(df, path)))
        return self._written[name]

    def adopt(self, name: str, path: str) -> None:
        """Serve the mart ``name`` from a copy already written at ``path`` from here on."""
        df = self.spark.read.parquet(path)
        self.__dict__[name] = df
        self._written[name] = df

    def store_staged(self, name: str, path: str) -> DataFrame:
        """Write the staged copy of a raw table; marts built from here on read that copy, by month and by user."""
        table = self.watched(name, stage(self.raw(name), name), lambda df: write_staged(df, name, path))
        kept = [*SCHEMAS[name].fieldNames(), *(["txn_month"] if name == "card_transactions" else [])]
        self._raw[name] = table.select(*kept)
        return table

    @cached_property
    def funnel_stages(self) -> DataFrame:
        return funnel.funnel_stages(self.raw("funnel_events"), self.raw("topups"), self.raw("card_transactions"))

    @cached_property
    def user_profile(self) -> DataFrame:
        return funnel.user_profile(self.raw("users"), self.funnel_stages, self.raw("experiment_assignments"),
                                   self.raw("incentive_payouts"), self.raw("channel_costs"))

    @cached_property
    def kyc_attempts(self) -> DataFrame:
        return funnel.attempt_facts(self.raw("funnel_events"), self.raw("users"))

    @cached_property
    def activity_monthly(self) -> DataFrame:
        return ledger.activity_monthly(self.raw("card_transactions"), self.raw("topups"), self.raw("subscriptions"),
                                       self.raw("incentive_payouts"), self.user_profile, self.rates)

    @cached_property
    def experiment_subjects(self) -> DataFrame:
        return subjects.subject_outcomes(self.raw("experiment_assignments"), self.user_profile,
                                         self.raw("card_transactions"), self.raw("subscriptions"),
                                         self.raw("incentive_payouts"), rates=self.rates)

    @cached_property
    def funnel_monthly(self) -> DataFrame:
        return funnel.funnel_counts(self.user_profile)

    @cached_property
    def kyc_daily(self) -> DataFrame:
        return funnel.decision_counts(self.user_profile)

    @cached_property
    def reject_reasons_monthly(self) -> DataFrame:
        return funnel.reason_counts(self.user_profile)

    @cached_property
    def experiment_daily(self) -> DataFrame:
        return subjects.daily_enrolment(self.experiment_subjects)


# Marts and exports of the build, each after those it is built from.
MARTS = ["funnel_stages", "user_profile", "kyc_attempts", "activity_monthly", "experiment_subjects",
         "funnel_monthly", "kyc_daily", "reject_reasons_monthly", "experiment_daily"]


def _write_staged(wh: Warehouse, target_dir: str) -> DataFrame:
    """Write every staged raw table under ``target_dir`` (replacing earlier copies); count rows."""
    rows = []
    for name in RAW_TABLES:
        rows.append((name, wh.store_staged(name, f"{target_dir}/staged/{name}").count()))
    return wh.spark.createDataFrame(rows, "table_name string, n_rows bigint")


# Named jobs -------------------------------------------------------------------------------------

def stage_sources_job(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stage the nine raw tables (declared schemas, day and month buckets) and write them.

    Returns one row per table with the number of rows read. Staged copies go to ``target_dir``,
    by default a fresh folder under the shared checkpoint folder, fully replaced on each run.
    """
    wh = Warehouse(spark, source_dir)
    target = target_dir or shared_dir(spark, "stage")
    return _write_staged(wh, target)


def funnel_stages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user with onboarding events: first time of each stage, attempts, first money events."""
    return Warehouse(spark, source_dir).funnel_stages


def user_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per sign-up with onboarding, activation, arm, acquisition cost and bonus."""
    return Warehouse(spark, source_dir).persisted("user_profile")


def kyc_attempts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document submission with the user's context and final outcome."""
    return Warehouse(spark, source_dir).persisted("kyc_attempts")


def activity_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-month ledger with activity flag, tenure, revenue and contribution margin."""
    return Warehouse(spark, source_dir).persisted("activity_monthly")


def experiment_subjects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per experiment subject with conversion and 60-day outcomes."""
    return Warehouse(spark, source_dir).persisted("experiment_subjects")


def funnel_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onboarding funnel counts per sign-up month, channel and device."""
    return Warehouse(spark, source_dir).persisted("funnel_monthly")


def kyc_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity-check decisions and approvals per decision day, platform and document type."""
    return Warehouse(spark, source_dir).persisted("kyc_daily")


def reject_reasons_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected users per month, platform, document type and reason."""
    return Warehouse(spark, source_dir).persisted("reject_reasons_monthly")


def experiment_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects assigned and converted within 14 days per assignment day and arm."""
    return Warehouse(spark, source_dir).persisted("experiment_daily")
