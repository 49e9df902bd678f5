"""Read and write shipment tables. Locations ending in ``.parquet`` are Parquet; others are CSV."""

import logging
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, octet_length, replace
from pyspark.sql.types import StringType, StructField, StructType

from quayside.operators.columns import with_clean_names
from quayside.operators.inference import with_inferred_types
from quayside.schema import CLEANED_SCHEMA, EXPORT_HEADERS, SCORE_SCHEMA, UPDATE_SCHEMA
from quayside.sources import files
from quayside.workspace import stage

log = logging.getLogger(__name__)
T = TypeVar("T")

# A single directory, or several in fallback order.
Folders = str | os.PathLike | Sequence[str | os.PathLike]

# Exceptions that Spark raises on file system, file or database failures.
STORAGE_ERRORS = (PySparkException, Py4JJavaError, OSError)

# Multiline CSV files are not splittable, so keep each file small enough for one task.
_ROWS_PER_CSV_FILE = 2_000_000
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DECLARED_TYPES = {
    field.name: field.dataType
    for schema in (CLEANED_SCHEMA, UPDATE_SCHEMA, SCORE_SCHEMA)
    for field in schema
}


class MissingInputError(FileNotFoundError):
    """Raised when none of an input's candidate locations can be read."""


def normalise_folders(folders: Folders) -> list[str]:
    """Return the directories as a list of strings without trailing slashes."""
    paths = [folders] if isinstance(folders, str | os.PathLike) else folders
    return [os.fspath(folder).rstrip("/") for folder in paths]


def candidate_paths(folders: Folders, *names: str) -> list[str]:
    """Return the path of each name under each directory, in directory order."""
    return [
        f"{folder}/{name}" for folder in normalise_folders(folders) for name in names
    ]


def table_locations(data_dir: Folders, name: str) -> list[str]:
    """Return a table's candidate locations, in order of preference."""
    return candidate_paths(data_dir, f"{name}.parquet", f"{name}.csv")


def load_table(spark: SparkSession, data_dir: Folders, *names: str) -> DataFrame:
    """Read the first of the named tables that can be found."""
    return read_first_table(
        spark, [path for name in names for path in table_locations(data_dir, name)]
    )


def read_first_table(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read the first readable location, with normalised column names.

    Most jobs scan their input more than once, so CSV is parsed once and staged as Parquet.
    """
    location, df = first_readable(spark, locations, read_table)
    return df if is_parquet(location) else stage(df)


def first_readable(
    spark: SparkSession,
    locations: Sequence[str],
    read_fn: Callable[[SparkSession, str], T],
) -> tuple[str, T]:
    """Return ``(location, result)`` for the first existing location that ``read_fn`` can open."""
    for location in locations:
        try:
            if files.exists(spark, location):
                return location, read_fn(spark, location)
        except STORAGE_ERRORS as error:
            log.warning("cannot read %s: %s", location, error_summary(error))
    raise MissingInputError(f"no readable input at {', '.join(locations)}")


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet or CSV table, mapping export headers to normalised column names.

    For CSV, types are inferred for columns that have no declared type.
    """
    if is_parquet(location):
        return with_clean_names(spark.read.parquet(location))
    df = with_clean_names(
        read_csv(spark, location, multi_line=needs_multi_line(spark, location))
    )
    return with_inferred_types(df, set(df.columns) - _DECLARED_TYPES.keys())


def read_csv_by_header(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files with any schema, inferring every column's type from all of its values.

    Export headers are mapped to normalised column names. Empty fields are null, quoted or not.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=needs_multi_line(spark, location)
    )
    raw_df = reader.csv(location, enforceSchema=False, mode="FAILFAST")
    return with_clean_names(with_inferred_types(raw_df, raw_df.columns))


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    infer: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read well-formed CSV files with a header. A malformed record fails the job.

    Without a ``schema``, known columns get their declared types and others are strings. ``infer``
    infers the schema instead, at the cost of an extra scan. A quoted empty field is an empty
    string and an unquoted one is null, matching ``write_csv``. ``multi_line`` allows line breaks
    inside values, but then each file is read by a single task.
    """
    # Spark reads quoted and unquoted empty fields as null unless nullValue is an unused sentinel.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )
    if infer:
        return reader.csv(location, inferSchema=True)
    if schema is None:
        schema = _declared_schema(reader.csv(location).columns)
    return reader.csv(location, schema=schema, enforceSchema=False, mode="FAILFAST")


def needs_multi_line(spark: SparkSession, location: str) -> bool:
    """Return whether the CSV files should be read with ``multi_line``.

    Always true for Spark output, whose files are small enough that they need no splitting. Other
    files are scanned in parallel for a line with unbalanced quotes.
    """
    if files.exists(spark, f"{location}/_SUCCESS"):
        return True
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(location).filter(quote_count % 2 == 1).isEmpty()


def write_table(df: DataFrame, location: str) -> int:
    """Overwrite the table at a location and return the number of rows written."""
    observation = Observation()
    observed_df = df.observe(observation, count(lit(1)).alias("rows"))
    if is_parquet(location):
        observed_df.write.parquet(location, mode="overwrite")
    else:
        write_csv(observed_df, location)
    return observation.get["rows"]


def write_and_reload(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at a location and read it back."""
    df.write.parquet(location, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_csv(df: DataFrame, location: str, single_file: bool = False) -> None:
    """Overwrite a directory of CSV files with headers. Use ``single_file`` for small reports only."""
    writer = (df.coalesce(1) if single_file else df).write
    writer.options(**_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE).csv(
        location, mode="overwrite"
    )


def write_backups(df: DataFrame, locations: Iterable[str]) -> list[str]:
    """Write backups and return the locations that failed. Storage errors are logged, not raised."""
    failed = []
    for location in locations:
        try:
            write_table(df, location)
        except STORAGE_ERRORS as error:
            log.warning(
                "could not write the copy at %s: %s", location, error_summary(error)
            )
            failed.append(location)
    return failed


def is_parquet(location: str) -> bool:
    """Return whether the location has a ``.parquet`` suffix."""
    return location.rstrip("/").endswith(".parquet")


def error_summary(error: Exception) -> str:
    """Return the first line of an error message, without the stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]


def _declared_schema(headers: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField(
                name, _DECLARED_TYPES.get(EXPORT_HEADERS.get(name, name), StringType())
            )
            for name in headers
        ]
    )
