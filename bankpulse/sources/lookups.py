"""Lookup tables kept as CSV files: read under declared types, with faulty records set aside.

Files follow RFC 4180: a header line, commas, and double quotes around fields that hold commas, quotes or line
breaks. A quoted empty field is an empty text and an unquoted one is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS, SchemaMismatch

LOOKUPS = ["app_releases", "channel_costs"]
# With a mark of its own for NULL, a quoted empty field stays an empty text.
CSV = {"multiLine": True, "nullValue": "\0", "escape": '"', "mode": "PERMISSIVE",
       "columnNameOfCorruptRecord": "_faulty"}

# What a field of each type must look like; anything else is faulty, even where a cast would bend it into a value.
PATTERNS = {T.DateType: r"\A\d{4}-\d{2}-\d{2}\z", T.DoubleType: r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z", T.LongType: r"\A[+-]?\d+\z"}


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every record's text as it stands in its file.

    Spark keeps the text of a record whose number of fields differs from the schema's. With a schema of one
    field this holds for every record but those of a single field, which then are their own text.
    """
    one_field = T.StructType([T.StructField("_field", T.StringType()), T.StructField("_faulty", T.StringType())])
    text = F.coalesce("_faulty", "_field", F.lit(""))
    return (spark.read.schema(one_field).options(header=True, **CSV).csv(path)
            .select(F.col("_metadata.file_path").alias("file"), F.regexp_replace(text, r"\r?\n\z", "").alias("record")))


def _typed(field: T.StructField) -> Column:
    """The field's value, NULL where the text does not stand for one."""
    value, pattern = F.col(f"_fields.{field.name}"), PATTERNS.get(type(field.dataType))
    return value if pattern is None else F.when(value.rlike(pattern), value.try_cast(field.dataType))


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The sound records of the CSV files at ``path`` under ``schema``, and the faulty ones as ``file, record``.

    A record is faulty if it has a field too many or too few, or a field that is no value of its declared type.
    Columns are found by the header, so their order does not matter; a header with other columns than
    declared fails the job. An empty line is no record.
    """
    header = spark.read.options(header=True, **CSV).csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise SchemaMismatch(f"{path}: columns {header}, declared {schema.names}")
    fields = ", ".join(f"`{name}` string" for name in [*header, "_faulty"])
    read = _records(spark, path).withColumn("_fields", F.from_csv("record", fields, {k: str(v) for k, v in CSV.items()}))
    read = read.select("file", "record", "_fields", *[_typed(f).alias(f.name) for f in schema.fields])
    lost = [F.col(f"_fields.{f.name}").isNotNull() & F.col(f.name).isNull() for f in schema.fields]
    faulty = reduce(Column.__or__, lost, F.col("_fields._faulty").isNotNull())
    return read.where(~faulty).select(*schema.names), read.where(faulty).select("file", "record")


def load_lookups(spark: SparkSession, lookup_dir: str, table_dir: str) -> DataFrame:
    """Load the release calendar and the channel costs from ``<lookup_dir>/<name>`` into new tables under ``table_dir``.

    Writes one table per lookup and ``faulty_records`` (``lookup, file, record``). Returns all sound rows with the name
    of their lookup; columns of the other lookup are NULL.
    """
    rows, faulty = {}, []
    for name in LOOKUPS:
        sound, bad = read_lookup(spark, f"{lookup_dir}/{name}", SCHEMAS[name])
        sound.write.parquet(f"{table_dir}/{name}")
        rows[name] = spark.read.schema(SCHEMAS[name]).parquet(f"{table_dir}/{name}").withColumn("lookup", F.lit(name))
        faulty.append(bad.select(F.lit(name).alias("lookup"), "file", "record"))
    reduce(DataFrame.unionByName, faulty).write.parquet(f"{table_dir}/faulty_records")
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows.values())
    return both.select("lookup", *[c for name in LOOKUPS for c in SCHEMAS[name].names])
