"""Tables written batch by batch, and the log of finished batches.

A table is kept as whole months, where a batch writes the months it touches anew and readers take each month as last
written, or as versions, where every batch adds its own rows. Every write goes to a new Parquet folder. A batch's folders count from the moment its lines
stand in the log, all at once. So a stopped batch leaves no trace and is simply done again, and readers are
never disturbed. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime
import uuid
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch string, number int, table string, folder string, month date"


class Line(NamedTuple):
    batch: str
    number: int
    table: str | None
    folder: str | None
    month: datetime.date | None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def in_months(month: Column, months: list[datetime.date | None]) -> Column:
    """Whether a month is among ``months``, which may hold NULL."""
    found = F.coalesce(month.isin([m for m in months if m is not None]), F.lit(False))
    return found | month.isNull() if None in months else found


def months_of(rows: DataFrame, month: str = "month") -> list[datetime.date | None]:
    """The months that occur in ``rows``: a few hundred at most, whatever the number of rows."""
    return [r[0] for r in rows.select(month).distinct().collect()]


class MonthlyTables:
    """Tables under one folder whose rows have a column ``month``, and the log of finished batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root.rstrip("/"), []
        rows = spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").collect() if exists(spark, f"{self.root}/log") else []
        # One line per batch, table and month: bounded by the number of batches and months.
        self.log = [Line(*r) for r in sorted(rows, key=lambda r: r.number)]

    def finished(self) -> set[str]:
        return {line.batch for line in self.log}

    def start(self) -> None:
        """Begin a batch: what a stopped one wrote never counts."""
        self.written = []

    def write(self, table: str, rows: DataFrame, months: list[datetime.date | None] | None, small: bool = True) -> DataFrame:
        """Write all rows of ``months`` and return them as stored; a month without rows will be empty.

        They count for other readers once the batch is finished. Without ``months`` the rows are one version
        of the table, in a single file if they are ``small``.
        """
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        if months is None:
            (rows.coalesce(1) if small else rows).write.parquet(folder)
        else:
            rows.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        self.written += [(table, folder, month) for month in months or [None]]
        return self.spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)

    def finish(self, batch: str) -> None:
        """Let everything written since the start count, as the work of ``batch``."""
        number = self.log[-1].number + 1 if self.log else 0
        lines = [Line(batch, number, *line) for line in self.written or [(None, None, None)]]
        self.spark.createDataFrame(lines, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.log += lines

    def read(self, table: str, schema: str, months: list[datetime.date | None] | None = None) -> DataFrame:
        """The table's rows, of ``months`` only if given; folders of other months are not read."""
        last = {line.month: line.folder for line in self.log if line.table == table}  # later lines replace earlier ones
        folders = defaultdict(list)
        for month, folder in last.items():
            if months is None or month in months:
                folders[folder].append(month)
        parts = [self.spark.read.schema(schema).parquet(folder).where(in_months(F.col("month"), some)) for folder, some in folders.items()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def versions(self, table: str, schema: str) -> list[DataFrame]:
        """What each finished batch wrote, oldest first."""
        folders = dict.fromkeys(line.folder for line in self.log if line.table == table)
        return [self.spark.read.schema(schema).parquet(folder) for folder in folders]
