"""Onboarding milestones maintained continuously from the event log read as a stream.

Events arrive as Parquet files in a folder, in any order, and a repeated event may arrive in a
different micro-batch than its first copy. Every milestone is an order-free aggregate per user:
first times are minima, the document type and reject reason are maxima, the latest submitted
version is a maximum over (time, event id), and the number of submissions is the size of the
set of submission ids. Such aggregates can be taken in parts, and a part that counts twice changes nothing.

So each micro-batch is reduced to one row per user that it touches, and these rows are appended to
the table; reading it merges a user's rows into one. The stream keeps no state and no watermark, so no event
is dropped for lateness. Progress lives in the checkpoint folder: a restarted query resumes after the last
finished micro-batch, and one that is replayed after a failure appends rows that change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.funnel import STAGE_EVENTS, SUBMITTED
from ..sources.tables import SCHEMAS

MILESTONE_COLUMNS = ["user_id", "signup_ts", "email_verified_ts", "kyc_start_ts", "first_doc_submitted_ts",
                     "kyc_approved_ts", "kyc_rejected_ts", "n_kyc_attempts", "doc_type", "reject_reason",
                     "app_version"]


def milestone_parts(events: DataFrame) -> DataFrame:
    """One row per user of some events, which ``merge_milestones`` can merge with those of others."""
    k, t = F.col("event_type"), F.col("event_ts")
    submitted = k == SUBMITTED
    version = F.when(submitted & F.col("app_version").isNotNull(), F.struct(t.alias("at"), "event_id", "app_version"))
    return events.groupBy("user_id").agg(
        *[F.min(F.when(k == name, t)).alias(col) for name, col in STAGE_EVENTS],
        F.collect_set(F.when(submitted, F.col("event_id"))).alias("submissions"),
        F.max("doc_type").alias("doc_type"), F.max("reject_reason").alias("reject_reason"), F.max(version).alias("version"))


def merge_milestones(parts: DataFrame) -> DataFrame:
    """The milestone table, one row per user. A user's submission ids are few."""
    submissions = F.size(F.array_distinct(F.flatten(F.collect_list("submissions"))))
    return parts.groupBy("user_id").agg(
        *[F.min(col).alias(col) for _, col in STAGE_EVENTS], submissions.cast("bigint").alias("n_kyc_attempts"),
        F.max("doc_type").alias("doc_type"), F.max("reject_reason").alias("reject_reason"),
        F.max("version")["app_version"].alias("app_version")).select(*MILESTONE_COLUMNS)


def start_milestones(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                     files_per_batch: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the milestone table at ``table_path``.

    ``available_now`` processes every file present and stops (a scheduled catch-up run);
    otherwise the query keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(SCHEMAS["funnel_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def append(batch: DataFrame, _: int) -> None:
        milestone_parts(batch).write.mode("append").parquet(table_path)

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint_path).queryName("funnel_milestones"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_milestones(spark: SparkSession, table_path: str) -> DataFrame:
    """The milestones of all users as the stream has them now."""
    return merge_milestones(spark.read.parquet(table_path))


def run_milestones(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Process every file now in ``source_dir`` and return the milestone table."""
    q = start_milestones(spark, source_dir, table_path, checkpoint_path, files_per_batch, True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_milestones(spark, table_path)
