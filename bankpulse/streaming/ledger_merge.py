"""The monthly activity ledger kept current by merging batches of money rows.

A batch holds new (or late, or repeated) rows of any of the four money tables. Merging it:

1. stores the batch's rows in the landing area, laid out by month; a batch that is already there is not
   stored again;
2. leaves out the rows that a finished batch brought before, and sums up the others per user and month, with the
   same operators as the full build. The measures are sums, so these rows are added to the ledger;
3. enters the batch in the log of finished batches, from which moment its rows count.

So a batch writes its own user-months only, and reads of earlier batches only the rows' keys in its own months.
Reading the ledger adds up the rows of each user-month. A user's activation month is that of their first card
transaction and follows from the ledger itself. Tenure is taken from it whenever the ledger is read, so a
late transaction that moves an activation moves the tenure in all months of that user, and none is rewritten.

``merge_pending`` applies, in order, every batch not yet in the log: a stopped run resumes after its last
finished batch, and a batch that was stopped is applied again. Merging a finished batch changes nothing.

Users and the event log are reference tables read whole: activation needs the user to have onboarding
events, as in the full build, and the channel comes from the users table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.columns import month_start
from ..operators import ledger
from ..sources.tables import SCHEMAS
from .months import MonthlyTables, exists, in_months, months_of

MONEY_TABLES = {
    "card_transactions": "txn_ts",
    "topups": "topup_ts",
    "subscriptions": "month",
    "incentive_payouts": "payout_ts",
}
MEASURES_SCHEMA = ("user_id long, n_card_txns long, card_spend_eur double, fx_spend_eur double, n_topups long, "
                   "topup_volume_eur double, subscription_eur double, bonus_cost_eur double, plan string, month date")
LANDED_MONTH = "landed_month"


class LedgerStore:
    """Landed rows and the ledger's months under one root folder."""

    def __init__(self, spark: SparkSession, root: str, users: DataFrame, events: DataFrame,
                 rates: ledger.Rates = ledger.DEFAULT_RATES):
        self.spark, self.root, self.rates = spark, root.rstrip("/"), rates
        self.users, self.events = users, events
        self.tables = MonthlyTables(spark, f"{self.root}/ledger")

    def landing(self, table: str, months: list | None = None, batches: list[str] | None = None) -> DataFrame:
        """Landed rows, of ``months`` and ``batches`` only if given; the folders of others are not read."""
        path = f"{self.root}/landing/{table}"
        schema = StructType([*SCHEMAS[table].fields, StructField(LANDED_MONTH, DateType())])
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("batch_id", StringType())])).parquet(path)
        if months is not None:
            rows = rows.where(in_months(F.col(LANDED_MONTH), months))
        if batches is not None:
            rows = rows.where(F.col("batch_id").isin(batches))
        return rows.select(*schema.fieldNames())

    def _land(self, batch_id: str, frames: dict[str, DataFrame]) -> None:
        """Store the rows; those left by a write that was stopped may stay, since copies count once."""
        for table, df in frames.items():
            path = f"{self.root}/landing/{table}/batch_id={batch_id}"
            if not exists(self.spark, f"{path}/_SUCCESS"):
                rows = df.select(*SCHEMAS[table].fieldNames()).withColumn(LANDED_MONTH, month_start(F.col(MONEY_TABLES[table])))
                rows.write.mode("append").partitionBy(LANDED_MONTH).parquet(path)

    def _new(self, table: str, batch_id: str) -> DataFrame:
        """The batch's rows that no finished batch brought: cards by their id, others as whole rows."""
        rows = self.landing(table, batches=[batch_id])
        earlier = self.landing(table, months_of(rows, LANDED_MONTH), sorted(self.tables.finished()))
        if table == "card_transactions":
            return rows.join(earlier.select("txn_id"), "txn_id", "left_anti")  # copies within the batch are left to the ledger
        return rows.subtract(earlier)

    def merge(self, batch_id: str, frames: dict[str, DataFrame]) -> None:
        """Merge one batch (a dict of money-table name to rows) into the ledger."""
        if batch_id in self.tables.finished():
            return
        self._land(batch_id, frames)
        rows = ledger.activity_ledger(*[self._new(t, batch_id).drop(LANDED_MONTH) for t in MONEY_TABLES])
        self.tables.start()
        self.tables.write("ledger", rows, None, False)
        self.tables.finish(batch_id)

    def merge_pending(self, batches: dict[str, dict[str, DataFrame]]) -> list[str]:
        """Merge, in batch-id order, every batch not yet finished; returns the ids merged now."""
        merged = sorted(set(batches) - self.tables.finished())
        for batch_id in merged:
            self.merge(batch_id, batches[batch_id])
        return merged

    def table(self) -> DataFrame:
        """The whole ledger with tenure, revenue and margin."""
        parts = reduce(DataFrame.unionByName, self.tables.versions("ledger", MEASURES_SCHEMA) or [self.spark.createDataFrame([], MEASURES_SCHEMA)])
        rows = parts.groupBy("user_id", "month").agg(*[F.sum(m).alias(m) for m in ledger.MEASURES], F.max("plan").alias("plan"))
        first = rows.where("n_card_txns > 0").groupBy("user_id").agg(F.min("month").alias("activation_month"))
        onboarded = first.join(self.events.select("user_id"), "user_id", "left_semi")
        profile = self.users.select("user_id", "channel").join(onboarded, "user_id", "left")
        return ledger.contribution_margin(ledger.with_tenure(rows, profile), self.rates).select(*ledger.LEDGER_COLUMNS)


def read_batches(spark: SparkSession, batch_root: str, batch_ids: list[str]) -> dict[str, dict[str, DataFrame]]:
    """Batches landed as ``<batch_root>/<table>/batch=<batch_id>`` Parquet folders (absent ones skipped)."""
    out = {}
    for b in batch_ids:
        frames = {}
        for t in MONEY_TABLES:
            path = f"{batch_root.rstrip('/')}/{t}/batch={b}"
            if exists(spark, path):
                frames[t] = spark.read.schema(SCHEMAS[t]).parquet(path)
        out[b] = frames
    return out
