"""Named-metric jobs over the marts, with their default dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.metrics import query_metrics
from ..operators.user_sets import activity_metrics
from .warehouse import Warehouse


def user_metrics_job(spark: SparkSession, source_dir: str, dimensions=("channel",), where=None) -> DataFrame:
    """Sign-up metrics of the user table by channel (or other declared dimensions)."""
    return query_metrics("user_profile", Warehouse(spark, source_dir).user_profile, None, dimensions, where)


def activity_metrics_job(spark: SparkSession, source_dir: str, dimensions=("month", "channel"), where=None,
                         sets: DataFrame | None = None) -> DataFrame:
    """Activity and margin metrics of the monthly ledger by month and channel.

    Given the build's table ``activity_sets``, any grouping is answered from it alone, and ``where`` may filter by the
    stored dimensions. A single question without that table is cheaper to answer from the ledger.
    """
    if sets is not None:
        return activity_metrics(sets, dimensions, where)
    return query_metrics("activity_monthly", Warehouse(spark, source_dir).activity_monthly, None, dimensions, where)


def attempt_metrics_job(spark: SparkSession, source_dir: str, dimensions=("platform", "doc_type"), where=None) -> DataFrame:
    """Submission metrics by platform and document type."""
    return query_metrics("kyc_attempts", Warehouse(spark, source_dir).kyc_attempts, None, dimensions, where)


def subject_metrics_job(spark: SparkSession, source_dir: str, dimensions=("variant", "channel"), where=None) -> DataFrame:
    """Experiment metrics by arm and channel."""
    return query_metrics("experiment_subjects", Warehouse(spark, source_dir).experiment_subjects, None, dimensions, where)
