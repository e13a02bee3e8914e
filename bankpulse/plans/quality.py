"""Declared data tests of the build, the test report, and the raw-table quarantine.

Targets name a table (raw, or a mart of the build) and a column. Raw tables are checked as
stored, with repeated rows kept.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.funnel import FUNNEL_STAGES
from ..session import shared_dir
from .warehouse import Warehouse

# Key columns declared unique, as (table, column).
UNIQUE_TARGETS = [
    ("users", "user_id"), ("funnel_events", "event_id"), ("card_transactions", "txn_id"),
    ("topups", "topup_id"), ("experiment_assignments", "user_id"), ("user_profile", "user_id"),
    ("kyc_attempts", "event_id"), ("experiment_subjects", "user_id"),
]

# Columns declared never NULL.
NOT_NULL_TARGETS = [
    ("users", "channel"), ("funnel_events", "user_id"), ("card_transactions", "user_id"),
    ("experiment_assignments", "variant"), ("experiment_subjects", "variant"),
]

# Declared vocabularies: acquisition channels, platforms, countries, age bands, onboarding event
# types, paid plans and experiment arms.
CHANNELS = ["organic", "referral", "paid_social", "influencer"]
PLATFORMS = ["ios", "android"]
COUNTRIES = ["FR", "ES", "PT", "PL", "RO"]
AGE_BANDS = ["18-24", "25-34", "35-44", "45+"]
EVENT_TYPES = ["signup_start", "email_verified", "kyc_start", "kyc_doc_submitted", "kyc_approved", "kyc_rejected"]
PLANS = ["plus", "premium"]
ARMS = ["control", "treatment"]

VALUE_TARGETS = [
    ("users", "channel", CHANNELS), ("users", "device", PLATFORMS), ("users", "country", COUNTRIES),
    ("users", "age_band", AGE_BANDS), ("funnel_events", "event_type", EVENT_TYPES),
    ("subscriptions", "plan", PLANS), ("experiment_assignments", "variant", ARMS),
    ("user_profile", "variant", ARMS), ("experiment_subjects", "variant", ARMS),
    ("kyc_attempts", "platform", PLATFORMS),
]

# Child tables whose user_id must exist in users.
REFERENCE_TARGETS = [("funnel_events", "user_id"), ("card_transactions", "user_id")]

# Intended assignment window of the experiment, [start, end).
WINDOW_START, WINDOW_END = "2025-10-01 00:00:00", "2025-11-15 00:00:00"
BALANCE_LIMIT = 4.0


def _table(wh: Warehouse, name: str) -> DataFrame:
    marts = {"user_profile": lambda: wh.user_profile, "kyc_attempts": lambda: wh.kyc_attempts,
             "experiment_subjects": lambda: wh.experiment_subjects, "funnel_monthly": lambda: wh.funnel_monthly}
    return marts[name]() if name in marts else wh.raw(name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_violations(wh: Warehouse) -> DataFrame:
    frames = [Q.check_unique(_table(wh, t), [c]).select(F.lit(f"{t}.{c}").alias("target"),
                                                       F.col(c).cast("bigint").alias("key_value"), "n_rows")
              for t, c in UNIQUE_TARGETS]
    return _union(frames)


def null_counts(wh: Warehouse) -> DataFrame:
    frames = [Q.count_nulls(_table(wh, t), c).select(F.lit(f"{t}.{c}").alias("target"), "n_null")
              for t, c in NOT_NULL_TARGETS]
    return _union(frames)


def value_violations(wh: Warehouse) -> DataFrame:
    frames = [Q.check_values(_table(wh, t), c, allowed).select(F.lit(f"{t}.{c}").alias("target"), "value", "n_rows")
              for t, c, allowed in VALUE_TARGETS]
    return _union(frames)


def reference_violations(wh: Warehouse) -> DataFrame:
    users = wh.raw("users")
    frames = [Q.check_references(_table(wh, t), users, c).select(F.lit(f"{t}.{c}").alias("target"),
                                                                F.col(c).alias("user_id"), "n_rows")
              for t, c in REFERENCE_TARGETS]
    return _union(frames)


def window_violations(wh: Warehouse) -> DataFrame:
    return Q.check_window(wh.raw("experiment_assignments"), "assigned_ts", WINDOW_START, WINDOW_END)


def balance_violation(wh: Warehouse) -> DataFrame:
    return Q.check_balance(wh.experiment_subjects, BALANCE_LIMIT)


def monotonic_violations(wh: Warehouse) -> DataFrame:
    return Q.check_monotonic(wh.funnel_monthly, [name for name, _ in FUNNEL_STAGES])


def order_violations(wh: Warehouse) -> DataFrame:
    return Q.check_order(wh.user_profile, "first_topup_ts", "activation_ts")


def eligibility_violations(wh: Warehouse) -> DataFrame:
    return Q.check_eligibility(wh.raw("incentive_payouts"), wh.raw("experiment_assignments"))


WINDOW_TEST = "check_window:experiment_assignments.assigned_ts"


def row_rules() -> dict[str, dict[str, Column]]:
    """Per table, the tests that look at one row at a time: what a row must not be, by the test's name."""
    rules: dict[str, dict[str, Column]] = defaultdict(dict)
    for t, c in NOT_NULL_TARGETS:
        rules[t][f"check_not_null:{t}.{c}"] = F.col(c).isNull()
    for t, c, allowed in VALUE_TARGETS:
        rules[t][f"check_values:{t}.{c}"] = Q.not_allowed(c, allowed)
    rules["experiment_assignments"][WINDOW_TEST] = Q.outside("assigned_ts", WINDOW_START, WINDOW_END)
    return dict(rules)


def watch(wh: Warehouse) -> None:
    """Let the tests of single rows be counted while the build writes its tables."""
    wh.rules = row_rules()


def passed_tests(wh: Warehouse) -> set[str]:
    """Tests of single rows that no row breaks, so that their tables need no further scan.

    Counts taken while writing are used where there are any; every other table is read once for all its tests.
    """
    unread = {table: rules for table, rules in row_rules().items() if not rules.keys() <= wh.broken.keys()}
    counts = [_table(wh, table).agg(F.map_from_entries(F.array(*[F.struct(F.lit(name), F.count_if(rule)) for name, rule in rules.items()])).alias("n"))
              for table, rules in unread.items()]
    for row in _union(counts).collect() if counts else []:
        wh.broken |= row["n"]
    return {name for name, n in wh.broken.items() if not n}


def violation_sets(wh: Warehouse) -> list[tuple[str, DataFrame]]:
    """Every declared test as (test name, violating rows)."""
    sets: list[tuple[str, DataFrame]] = []
    for t, c in UNIQUE_TARGETS:
        sets.append((f"check_unique:{t}.{c}", Q.check_unique(_table(wh, t), [c])))
    for t, c in NOT_NULL_TARGETS:
        sets.append((f"check_not_null:{t}.{c}", Q.check_not_null(_table(wh, t), c)))
    for t, c, allowed in VALUE_TARGETS:
        sets.append((f"check_values:{t}.{c}", Q.check_values(_table(wh, t), c, allowed)))
    for t, c in REFERENCE_TARGETS:
        sets.append((f"check_references:{t}.{c}", Q.check_references(_table(wh, t), wh.raw("users"), c)))
    sets.append((WINDOW_TEST, window_violations(wh)))
    sets.append(("check_balance:experiment_subjects.variant", balance_violation(wh)))
    sets.append(("check_monotonic:funnel_monthly", monotonic_violations(wh)))
    sets.append(("check_order:user_profile.activation_ts", order_violations(wh)))
    sets.append(("check_eligibility:incentive_payouts.user_id", eligibility_violations(wh)))
    return sets


class DataTestFailure(RuntimeError):
    """Raised by a build when a declared data test returns rows."""


def run_data_tests(wh: Warehouse, keep_dir: str | None = None, fail: bool = False) -> DataFrame:
    """Run every declared test; one report row per test.

    The violating rows of all tests are written once, as JSON text per row partitioned by test,
    under ``keep_dir`` (a fresh shared folder by default) and the counts are read back from that
    copy. Tests of single rows that no row breaks need no query of their own. With ``fail=True`` a test with violations
    raises :class:`DataTestFailure` after the rows are kept.
    """
    spark = wh.spark
    keep_dir = keep_dir or shared_dir(spark, "data_tests")
    passed, sets = passed_tests(wh), violation_sets(wh)
    rows = _union([df.select(F.lit(name).alias("test_name"), F.to_json(F.struct(*df.columns)).alias("row"))
                   for name, df in sets if name not in passed])
    rows.write.mode("overwrite").partitionBy("test_name").parquet(keep_dir)
    kept = spark.read.parquet(keep_dir)
    counts = kept.groupBy("test_name").agg(F.count(F.lit(1)).alias("n_violations"))
    names = spark.createDataFrame([(n,) for n, _ in sets], "test_name string")
    report = (names.join(counts, "test_name", "left")
              .select("test_name", F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"))
              .withColumn("passed", F.col("n_violations") == 0))
    if fail:
        failed = report.filter(~F.col("passed")).select("test_name").collect()
        if failed:
            raise DataTestFailure("data tests failed: " + ", ".join(r.test_name for r in failed)
                                  + f"; violating rows kept in {keep_dir}")
    return report


# Rules of the raw-table quarantine, in the order they are tested.
CLOSE_TS = "2026-06-01 00:00:00"
QUARANTINE_SOURCES = [
    ("funnel_events", "event_id", None, None),
    ("card_transactions", "txn_id", "txn_ts", None),
    ("topups", "topup_id", "topup_ts", "amount_eur"),
]


def quarantine(wh: Warehouse) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per raw table: (clean rows, quarantined rows with table_name, row_id and reason).

    The reason is the first failing rule: orphan user, unknown event type, posted at or after the
    period close, non-positive top-up. Users are joined once per table as a left join, keeping
    every row (repeats included).
    """
    users = wh.raw("users").select("user_id").distinct().withColumn("_known", F.lit(True))
    out = {}
    for name, id_col, ts_col, amount_col in QUARANTINE_SOURCES:
        df = wh.raw(name).join(users, "user_id", "left")
        reason = F.when(F.col("_known").isNull(), F.lit("orphan"))
        if name == "funnel_events":
            reason = reason.when(~F.col("event_type").isin(EVENT_TYPES), F.lit("bad_type"))
        if ts_col:
            reason = reason.when(F.col(ts_col) >= F.lit(CLOSE_TS).cast("timestamp_ntz"), F.lit("after_close"))
        if amount_col:
            reason = reason.when(F.col(amount_col) <= 0, F.lit("non_positive"))
        tagged = df.withColumn("_reason", reason)
        clean = tagged.filter(F.col("_reason").isNull()).drop("_known", "_reason")
        bad = tagged.filter(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"), F.col("_reason").alias("reason"))
        out[name] = (clean, bad)
    return out


# Named jobs -------------------------------------------------------------------------------------

def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated non-NULL key values in the declared key columns."""
    return unique_violations(Warehouse(spark, source_dir))


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in the columns declared never NULL, one row per column."""
    return null_counts(Warehouse(spark, source_dir))


def check_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the declared vocabularies, with their row counts."""
    return value_violations(Warehouse(spark, source_dir))


def check_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event and transaction user ids without a users row."""
    return reference_violations(Warehouse(spark, source_dir))


def check_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments outside the intended assignment window."""
    return window_violations(Warehouse(spark, source_dir))


def check_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arm-balance row when the split is too uneven; no row otherwise."""
    return balance_violation(Warehouse(spark, source_dir))


def check_monotonic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel rows where a stage exceeds the stage before it."""
    return monotonic_violations(Warehouse(spark, source_dir))


def check_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose first card transaction has no top-up or precedes the first top-up."""
    return order_violations(Warehouse(spark, source_dir))


def check_eligibility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus payouts to users outside the treatment arm."""
    return eligibility_violations(Warehouse(spark, source_dir))


def data_tests_job(spark: SparkSession, source_dir: str, keep_dir: str | None = None,
                   fail: bool = False) -> DataFrame:
    """Report of every declared data test: name, violations, passed.

    The marts under test are written first, and tests of single rows counted on the way.
    """
    wh = Warehouse(spark, source_dir)
    watch(wh)
    for mart in ("user_profile", "kyc_attempts", "experiment_subjects"):
        wh.persisted(mart)
    return run_data_tests(wh, keep_dir, fail)


def raw_quarantine_job(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Split the raw money and event tables into clean and quarantined rows and write both.

    Returns the quarantined rows (table_name, row_id, reason) as written.
    """
    wh = Warehouse(spark, source_dir)
    target = target_dir or shared_dir(spark, "quarantine")
    for name, (clean, bad) in quarantine(wh).items():
        clean.write.mode("overwrite").parquet(f"{target}/clean/{name}")
        bad.write.mode("overwrite").parquet(f"{target}/quarantined/{name}")
    return spark.read.parquet(*[f"{target}/quarantined/{n}" for n, *_ in QUARANTINE_SOURCES])
