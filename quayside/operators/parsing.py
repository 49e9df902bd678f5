"""Parse numbered CSV lines into typed records, rejected lines and per-file schemas.

The input has ``file_name``, ``line_no`` and ``line_text``. The first line of a file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from quayside.functions import csv_fields
from quayside.functions.expressions import first_match
from quayside.schema import (
    EXPORT_HEADERS,
    EXPORT_SCHEMA,
    LATE,
    OUTCOME,
    SHIPMENT_COLUMNS,
)

_REJECTED_STATUSES = ("shape", "type")


def parse_lines(lines: DataFrame, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Parse each line into typed columns with normalised names, and add a ``status``.

    The status is 'skipped' for headers and blank lines, 'shape' for invalid quoting or the wrong
    number of fields, 'type' for an invalid value in an integer field (the first such field is
    ``first_bad_position``), and otherwise 'loaded'.
    """
    typed_columns, type_errors = {}, []
    for index, field in enumerate(schema):
        name = EXPORT_HEADERS.get(field.name, field.name)
        text = get("fields", index)
        if isinstance(field.dataType, IntegralType):
            typed_columns[name] = csv_fields.parse_strict_integer(text, field.dataType)
            type_errors.append((isnull(name) & (text != ""), index + 1))
        else:
            typed_columns[name] = when(text != "", text)

    is_record = _is_record(len(schema))
    status = (
        when(_is_skipped(), "skipped")
        .when(~is_record, "shape")
        .when(isnotnull("first_bad_position"), "type")
        .otherwise("loaded")
    )
    return (
        _with_fields(lines, len(schema))
        .withColumns(typed_columns)
        .withColumn("first_bad_position", when(is_record, first_match(type_errors)))
        # The explode blocks predicate pushdown, which would re-split the line once per field.
        .withColumn("status", explode(array(status)))
        .drop("fields")
    )


def loaded_records(parsed: DataFrame) -> DataFrame:
    """Return the valid shipment records from the output of ``parse_lines``."""
    return parsed.filter("status = 'loaded'").select(*SHIPMENT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``parse_lines``, with their location and the reason."""
    return parsed.filter(col("status").isin(*_REJECTED_STATUSES)).select(
        "file_name",
        "line_no",
        col("status").alias("reason"),
        "first_bad_position",
        "line_text",
    )


def is_possibly_malformed() -> Column:
    """Return a predicate that matches every malformed line, with few false positives."""
    return ~csv_fields.passes_fast_validation(col("line_text"), EXPORT_SCHEMA)


def without_line_numbers(lines: DataFrame) -> DataFrame:
    """Set ``line_no`` to 0 so that ``parse_lines`` does not treat any line as a header."""
    return lines.withColumn("line_no", lit(0))


def load_log(parsed: DataFrame) -> DataFrame:
    """Count each file's skipped, loaded and rejected lines, and the late shipments loaded."""
    status = col("status")
    return parsed.groupBy("file_name").agg(
        count_if(status == "skipped").alias("skipped"),
        count_if(status == "loaded").alias("loaded"),
        count_if(status.isin(*_REJECTED_STATUSES)).alias("rejected"),
        count_if((status == "loaded") & (col(OUTCOME) == LATE)).alias("late"),
    )


def inferred_types(lines: DataFrame, num_fields: int = len(EXPORT_SCHEMA)) -> DataFrame:
    """Return the non-empty count and narrowest type per file and field, from well-formed records."""
    # Treat other lines as empty records so that files without records still appear in the output.
    raw_fields = when(_is_record(num_fields), col("fields")).otherwise(
        array_repeat(lit(""), num_fields)
    )
    widest_type_index = F.max(csv_fields.infer_type_index(col("text")))
    inferred_type = coalesce(
        get(lit(list(csv_fields.FIELD_TYPES)), widest_type_index), lit("string")
    )
    return (
        _with_fields(lines, num_fields)
        .select("file_name", posexplode(raw_fields).alias("index", "text"))
        .groupBy("file_name", (col("index") + 1).alias("position"))
        .agg(
            count_if(col("text") != "").alias("filled"),
            inferred_type.alias("inferred_type"),
        )
    )


def _with_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    fields = csv_fields.split_fields(col("line_text"), num_fields)
    return lines.withColumn("fields", when(~_is_skipped(), fields))


def _is_skipped() -> Column:
    return (col("line_no") == 1) | (trim("line_text") == "")


def _is_record(num_fields: int) -> Column:
    return array_size("fields").eqNullSafe(num_fields)
