"""Call records as they are delivered: text files with semicolons, a header each, and some broken records.

Text stands in double quotes (doubled inside), so it may hold separators and line breaks; an empty field
without quotes is null. Since records may span lines, one task reads a whole file: deliver many files, not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import materialize
from kestrel.sources.schemas import CAMPAIGN_SCHEMA
from kestrel.sources.tables import write_parquet

BROKEN = "_broken_record"
#: Stands for null while reading, so that quoted empty text stays empty text.
_NULL = "\u0001null\u0001"


def delivered_records(spark: SparkSession, path: str) -> DataFrame:
    """All records with the columns of the call table; of broken ones, ``_broken_record`` holds the text.

    A record is broken if fields are missing or a number can't be read. The records are stored first: a
    later query for few columns would otherwise only find what is broken in those.
    """
    schema = T.StructType([*CAMPAIGN_SCHEMA.fields, T.StructField(BROKEN, T.StringType())])
    options = {"header": True, "sep": ";", "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": _NULL,
               "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    return materialize(spark.read.schema(schema).options(**options).csv(path))


def campaign_csv_intake(spark: SparkSession, path: str) -> DataFrame:
    """The unbroken call records of the delivered files, typed; repeated records stay."""
    return delivered_records(spark, path).where(F.col(BROKEN).isNull()).drop(BROKEN)


def run_campaign_csv_intake(spark: SparkSession, path: str, out_dir: str) -> dict:
    """Write the typed calls and the text of broken records; return counts, column types and the first five calls."""
    records = delivered_records(spark, path)
    calls = records.where(F.col(BROKEN).isNull()).drop(BROKEN)
    write_parquet(calls, f"{out_dir}/calls")
    write_parquet(records.where(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("record")), f"{out_dir}/quarantine")
    counts = records.agg(F.count(F.lit(1)).alias("read"), F.count(BROKEN).alias("quarantined")).first()
    return {"read": counts["read"], "quarantined": counts["quarantined"], "kept": counts["read"] - counts["quarantined"],
            "types": dict(calls.dtypes), "first": [r.asDict() for r in calls.limit(5).collect()]}
