"""Strict CSV and JSON Lines readers that flag malformed records.

Each reader returns the schema's columns plus `rejected`, which holds the text of an invalid
record and is null for a valid one.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_csv, when
from pyspark.sql.types import StructType

from gleanery.functions.binding import evaluate_once
from gleanery.functions.json_values import parse_strict
from gleanery.schemas import STRING, columns

_STRICT_DATE_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}


def read_csv_dump(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Sequence[str],
    line_sep: str = "\n",
) -> DataFrame:
    """Read a database CSV dump with a header, quotes escaped by doubling, and unquoted empty fields as null.

    Fields may span lines, so each file is read by a single task. Export large tables as multiple files.
    """
    df = spark.read.options(**_STRICT_DATE_OPTIONS).csv(
        path,
        schema=columns(*schema, rejected=STRING),
        header=True,
        multiLine=True,
        escape='"',
        lineSep=line_sep,
        # Use a sentinel that matches no field; otherwise Spark also reads "" as null.
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="rejected",
    )
    incomplete_record = when(
        _has_null_required_field(required_columns),
        to_csv(struct(*schema.names), {"escape": '"'}),
    )
    return df.withColumn("rejected", coalesce("rejected", incomplete_record))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType, required_columns: Sequence[str]
) -> DataFrame:
    """Read files with one JSON object per line, skipping empty lines."""
    line = col("value")
    record = parse_strict(line, schema.simpleString(), **_STRICT_DATE_OPTIONS)
    return (
        spark.read.text(path)
        .where(line != "")
        .select(line.alias("_line"), evaluate_once(record).alias("record"))
        .select("_line", "record.*")
        .select(
            *schema.names,
            when(_has_null_required_field(required_columns), col("_line")).alias(
                "rejected"
            )
        )
    )


def _has_null_required_field(required_columns: Sequence[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in required_columns))
