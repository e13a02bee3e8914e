"""Small column-expression helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_index(col) -> Column:
    """Calendar month number (year * 12 + month); differences give whole calendar months."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def months_between_calendar(later, earlier) -> Column:
    """Calendar months from ``earlier`` to ``later`` (31 Jan -> 1 Feb is 1), as int."""
    return (month_index(later) - month_index(earlier)).cast("int")


def month_start(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def days(n: int) -> Column:
    """A day-time interval literal of ``n`` days."""
    return F.expr(f"INTERVAL {int(n)} DAYS")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (NULL counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def mean_if(value: Column, cond: Column) -> Column:
    """Mean of ``value`` over rows where ``cond`` is true; NULL when there are none."""
    return F.avg(F.when(cond, value))


def as_int(cond: Column) -> Column:
    """Boolean as 0/1 double, NULL as 0."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of ``one_row``, a global aggregate of one row, added to each row.

    The columns become scalar subqueries: Spark evaluates the aggregate once (merging subqueries
    over the same plan) and inlines the values, so no join or exchange touches ``df``. A second
    row in ``one_row`` is an error at run time rather than a silent pairing of rows.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, counted: DataFrame | None = None) -> DataFrame:
    """Broadcast-hint ``df`` only after checking that it holds at most ``max_rows`` rows.

    Where a row of ``df`` gathers many rows of another frame, ``counted`` names the frame whose rows count.

    Used for lookups (release calendar, channel costs, tiny per-segment results). When the check
    fails, the frame is returned unchanged and Spark plans a shuffle join instead.
    """
    n = (df if counted is None else counted).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def long_form(df: DataFrame, section: str, labels: Sequence[str] = ()) -> DataFrame:
    """Numeric columns of a result as rows (section, label, metric, value), for reports of many parts.

    The label joins the columns ``labels`` by ``|``; it is NULL without any.
    """
    numbers = [f.name for f in df.schema.fields if f.name not in labels and f.dataType.typeName() in ("double", "long", "integer")]
    label = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in labels]) if labels else F.lit(None).cast("string")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numbers]))
    return df.select(F.lit(section).alias("section"), label.alias("label"), each.alias("_m")).select("section", "label", "_m.metric", "_m.value")
