"""Declared schemas of the raw tables, typed readers, staging and table sinks.

Every raw table is read with a declared ``StructType``. The file's own footer schema is compared
with the declaration first, so a file whose columns or types drifted fails the job instead of
silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG, DOUBLE, STRING, BOOL = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column names and types of the raw tables.
SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", LONG), ("signup_ts", TS), ("channel", STRING), ("country", STRING),
                     ("device", STRING), ("age_band", STRING)),
    "funnel_events": _schema(("event_id", LONG), ("user_id", LONG), ("event_type", STRING), ("event_ts", TS),
                             ("attempt", LONG), ("doc_type", STRING), ("app_version", STRING),
                             ("reject_reason", STRING)),
    "card_transactions": _schema(("txn_id", LONG), ("user_id", LONG), ("txn_ts", TS), ("amount_eur", DOUBLE),
                                 ("mcc_category", STRING), ("is_fx", BOOL)),
    "card_changes": _schema(("change_id", LONG), ("batch_no", LONG), ("txn_id", LONG), ("user_id", LONG), ("txn_ts", TS),
                            ("amount_eur", DOUBLE), ("mcc_category", STRING), ("is_fx", BOOL), ("is_cancelled", BOOL)),
    "topups": _schema(("topup_id", LONG), ("user_id", LONG), ("topup_ts", TS), ("amount_eur", DOUBLE),
                      ("method", STRING)),
    "subscriptions": _schema(("user_id", LONG), ("month", TS), ("plan", STRING), ("mrr_eur", DOUBLE)),
    "experiment_assignments": _schema(("user_id", LONG), ("variant", STRING), ("experiment_id", STRING),
                                      ("assigned_ts", TS)),
    "experiment_enrolments": _schema(("user_id", LONG), ("experiment_id", STRING), ("variant", STRING), ("assigned_ts", TS)),
    "incentive_payouts": _schema(("user_id", LONG), ("payout_ts", TS), ("amount_eur", DOUBLE), ("campaign", STRING)),
    "app_releases": _schema(("platform", STRING), ("version", STRING), ("release_date", DATE)),
    "channel_costs": _schema(("channel", STRING), ("cac_eur", DOUBLE)),
    "assignment_truth": _schema(("user_id", LONG), ("variant", STRING), ("u_draw", DOUBLE), ("p_control", DOUBLE),
                                ("p_treatment", DOUBLE), ("incremental_potential", BOOL)),
    "user_traits": _schema(("user_id", LONG), ("doc_type", STRING), ("engagement_lambda", DOUBLE),
                           ("lambda_base", DOUBLE), ("lambda_effective", DOUBLE), ("churn_base", DOUBLE)),
}

# The nine tables the warehouse build stages, in build order.
RAW_TABLES = ["users", "funnel_events", "card_transactions", "topups", "subscriptions",
              "experiment_assignments", "incentive_payouts", "app_releases", "channel_costs"]

# Day and month buckets added by staging: table -> (timestamp column, [(new column, grain)]).
STAGE_BUCKETS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "users": ("signup_ts", [("signup_date", "day"), ("signup_month", "month")]),
    "funnel_events": ("event_ts", [("event_date", "day")]),
    "experiment_assignments": ("assigned_ts", [("assigned_date", "day")]),
    "card_transactions": ("txn_ts", [("txn_month", "month")]),
    "topups": ("topup_ts", [("topup_month", "month")]),
    "incentive_payouts": ("payout_ts", [("payout_month", "month")]),
}


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the columns and their types are those declared."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    problems += [f"undeclared column {c}" for c in have if c not in declared.names]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None,
               path: str | None = None) -> DataFrame:
    """Scan a named Parquet source under its declared schema.

    The footer schema is checked first (a metadata-only read); the scan itself uses the declared
    schema so column pruning and filter pushdown reach the Parquet reader.
    """
    schema = schema or SCHEMAS[name]
    path = path or table_path(source_dir, name)
    check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, schema, name)  # of every file
    return spark.read.schema(schema).parquet(path)


def month_start(col) -> F.Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col), "month")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Project a raw table and add its day and month buckets. Keeps every row as read."""
    if name not in STAGE_BUCKETS:
        return df
    ts, buckets = STAGE_BUCKETS[name]
    extra = {}
    for col, grain in buckets:
        extra[col] = F.to_date(F.col(ts)) if grain == "day" else month_start(F.col(ts))
    return df.withColumns(extra)


def load_sources(spark: SparkSession, source_dir: str, names: list[str] | None = None,
                 staged: bool = True) -> dict[str, DataFrame]:
    """Read (and stage) a set of raw tables from ``source_dir``."""
    out = {}
    for name in names or RAW_TABLES:
        df = read_table(spark, source_dir, name)
        out[name] = stage(df, name) if staged else df
    return out


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Fully refresh a table: overwrite everything previously written at ``path``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def export_series(df: DataFrame, keys: list[str], doc_key: str, order: str, series: list[str],
                  path: str | None = None) -> DataFrame:
    """Nest aggregate rows into ordered arrays per key; optionally write one JSON document per ``doc_key``.

    Each output row holds, for one combination of ``keys``, the ``series`` columns as arrays
    ordered by ``order``. A series is bounded by the number of distinct ``order`` values per key
    (tenure months, days), not by the data volume. When ``path`` is given the rows are grouped into
    one document per ``doc_key`` value and written as JSON, replacing earlier exports.
    """
    packed = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in series])))
    nested = df.groupBy(*keys).agg(packed.alias("_s"))
    out = nested.select(*keys, *[F.col("_s").getField(c).alias(a) for c, a in
                                 [("_o", order)] + [(c, c) for c in series]])
    if path is not None:
        others = [k for k in keys if k != doc_key]
        docs = out.groupBy(doc_key).agg(
            F.array_sort(F.collect_list(F.struct(*others, *[order] + series))).alias("series"))
        (docs.repartition(doc_key).write.mode("overwrite").partitionBy(doc_key).json(path))
    return out
