"""The full cleaning job, standalone jobs for each step, and reports on their effects."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside import rules
from quayside.operators import cleaning, outliers
from quayside.operators.columns import present, create_local_dataframe, union_with_label
from quayside.operators.quality import missing_counts
from quayside.operators.statistics import profile_against_target
from quayside.reporting import read_report, write_report
from quayside.schema import ID, NUMERICS, OUTCOME
from quayside.settings import Settings
from quayside.sources.tables import (
    Folders,
    normalise_folders,
    first_readable,
    candidate_paths,
    is_parquet,
    load_table,
    read_first_table,
    write_backups,
    write_table,
)
from quayside.workspace import run_concurrently, repartition_if_small, output_folder

CLEANED_CSV = "cleaned_shipments.csv"
CLEANED_PARQUET = "cleaned_shipments.parquet"

_CASCADE_STEP_SCHEMA = "q1 int, q3 int, rows_in long, rows_out long"


@dataclass(frozen=True)
class CleaningResult:
    """Fitted imputations, outlier fences, and null and row counts from a cleaning run."""

    gaps: dict[str, cleaning.Imputation]
    fences: list[outliers.Fence]
    input_rows: int
    missing: dict[str, int]
    rows: int

    def steps(self) -> list[tuple[outliers.Fence, int]]:
        """Return each fence in the outlier cascade with the row count after applying it."""
        return list(
            zip(self.fences, outliers.rows_out(self.fences, self.rows), strict=True)
        )

    def removed(self) -> dict[str, int]:
        """Return the number of rows removed by each column's outlier fence."""
        return {
            fence.column: fence.rows_in - rows_out for fence, rows_out in self.steps()
        }


def store_cleaned(
    raw: DataFrame,
    folder: str,
    table: str = CLEANED_CSV,
    copies: Sequence[str] = (),
    rank_error: float | None = None,
    chosen: rules.CleaningRules = rules.CleaningRules(),
) -> CleaningResult:
    """Clean shipments and write them to ``folder/table``, with best-effort backups to ``copies``."""
    spark = raw.sparkSession
    output_path = f"{folder}/{table}"
    result = cleaning.clean(raw, chosen, rank_error)
    cleaned = repartition_if_small(result.rows)
    output_rows, failed_backups, non_imputed_nulls, input_rows = run_concurrently(
        spark,
        lambda: write_table(cleaned, output_path),
        lambda: write_backups(cleaned, copies),
        lambda: missing_counts(
            raw, [name for name in raw.columns if name not in result.gaps]
        ),
        raw.count,
    )
    null_counts = non_imputed_nulls | {
        name: imputation.missing for name, imputation in result.gaps.items()
    }
    summary = CleaningResult(
        result.gaps, result.fences, input_rows, null_counts, output_rows
    )
    write_report(
        spark,
        folder,
        "cleaning",
        input_rows=input_rows,
        missing=null_counts,
        missing_pct={
            name: 100 * n / input_rows for name, n in null_counts.items() if input_rows
        },
        fill_values={
            name: imputation.fill_value for name, imputation in summary.gaps.items()
        },
        outliers_removed=summary.removed(),
        schema=dict(cleaned.dtypes),
        rows=output_rows,
        written=[output_path, *[path for path in copies if path not in failed_backups]],
        failed_copies=failed_backups,
    )
    return summary


def read_cleaned(spark: SparkSession, folders: Folders) -> DataFrame:
    """Read cleaned shipments from the first folder that has them, preferring Parquet over CSV.

    Only the latest cleaning run's outputs are tried, so a stale backup is never read.
    """
    return first_readable(spark, normalise_folders(folders), _read_last_cleaned)[1]


def read_or_clean_shipments(
    spark: SparkSession, data_dir: Folders, folder: str, cleaned_dir: Folders | None
) -> DataFrame:
    """Read shipments from ``cleaned_dir``, or clean, write and reload the raw data if it is None."""
    if cleaned_dir is None:
        store_cleaned(load_table(spark, data_dir, "shipments"), folder, CLEANED_PARQUET)
    return read_cleaned(spark, cleaned_dir or folder)


def clean_shipments(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    copy_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Impute nulls, normalise categories, repair ranges, derive columns, drop outliers and save.

    Overwrites the cleaned CSV directory. A Parquet backup is written alongside it or to
    ``copy_dir``; a failed backup is reported but does not fail the job. Only the cleaning rules
    in ``settings`` are used.
    """
    folder = output_folder(spark, output_dir)
    raw = load_table(spark, data_dir, "shipments")
    backup_paths = candidate_paths(copy_dir or folder, CLEANED_PARQUET)
    store_cleaned(raw, folder, copies=backup_paths, chosen=settings.cleaning)
    return read_cleaned(spark, folder)


def clean_shipments_approximate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rank_error: float = rules.RANK_ERROR,
) -> DataFrame:
    """Clean with approximate medians and quartiles; return the values used and exact row counts.

    The quantile sketches are non-deterministic, so runs may differ within ``rank_error``.
    """
    raw = load_table(spark, data_dir, "shipments")
    summary = store_cleaned(
        raw, output_folder(spark, output_dir), rank_error=rank_error
    )
    steps = {
        fence.column: (step, fence.q1, fence.q3, fence.rows_in, rows_out)
        for step, (fence, rows_out) in enumerate(summary.steps(), start=1)
    }
    rows = [
        (name, imputation.missing, imputation.fill_value, *steps.get(name, [None] * 5))
        for name, imputation in summary.gaps.items()
        if name in NUMERICS
    ]
    schema = f"variable string, missing long, fill_value int, step int, {_CASCADE_STEP_SCHEMA}"
    return create_local_dataframe(spark, rows, schema)


def impute_missing_values(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric columns with the median and categorical ones with the most frequent raw value.

    ``filled_cells`` counts the imputed values in each row. Gender and outcome are never imputed.
    """
    raw = load_table(spark, data_dir, "shipments")
    imputations = cleaning.fit_imputations(raw)
    report = {name: asdict(imputation) for name, imputation in imputations.items()}
    write_report(spark, output_folder(spark, output_dir), "imputation", **report)
    return cleaning.impute_with_counts(raw, imputations)


def category_spelling_map(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each raw category value's normalised form, its count, and whether it is recognised."""
    return cleaning.spelling_map(load_table(spark, data_dir, "shipments"))


def validate_ranges(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    range_rules: Sequence[rules.RangeRule] = rules.RANGE_RULES,
) -> DataFrame:
    """Return all out-of-range values, and write the table with them replaced by defaults."""
    raw = load_table(spark, data_dir, "shipments")
    repaired = repartition_if_small(cleaning.repair_ranges(raw, range_rules))
    write_table(
        repaired, f"{output_folder(spark, output_dir)}/validated_shipments.parquet"
    )
    return cleaning.range_violations(raw, ID, range_rules)


def repair_shipments(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Impute nulls, normalise categories and repair ranges, for callers that need every row kept."""
    raw = load_table(spark, data_dir, "shipments")
    return cleaning.repair(raw, cleaning.fit_imputations(raw))


def outlier_cascade_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report the bounds and the number of raw rows removed at each step of the outlier cascade."""
    raw = load_table(spark, data_dir, "shipments")
    return outliers.removal_report(raw, outliers.compute_cascade_fences(raw))


def flag_outliers_one_pass(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return outlier shipments, computing each column's fence over the full table."""
    raw = load_table(spark, data_dir, "shipments")
    numeric_df = raw.select(ID, *present(raw, rules.OUTLIER_COLUMNS))
    return outliers.flag_outliers(numeric_df, outliers.compute_fences(numeric_df))


def remove_outliers_until_stable(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run the outlier cascade to convergence, write the remaining rows and return a step log."""
    raw = load_table(spark, data_dir, "shipments")
    steps = [
        (round_no, step, fence)
        for round_no, fences in enumerate(
            outliers.compute_fences_until_stable(raw), start=1
        )
        for step, fence in enumerate(fences, start=1)
    ]
    fences = [fence for *_, fence in steps]
    inliers = repartition_if_small(raw.filter(outliers.within_fences(fences)))
    row_count = write_table(
        inliers, f"{output_folder(spark, output_dir)}/stable_shipments.parquet"
    )
    step_log = [
        (round_no, step, fence.column, fence.q1, fence.q3, fence.rows_in, rows_out)
        for (round_no, step, fence), rows_out in zip(
            steps, outliers.rows_out(fences, row_count), strict=True
        )
    ]
    return create_local_dataframe(
        spark,
        step_log,
        f"round_no int, step int, column_name string, {_CASCADE_STEP_SCHEMA}",
    )


def cleaning_impact(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Profile the numeric columns and the outcome before and after cleaning."""
    variables = (*NUMERICS, OUTCOME)
    # Categorical columns never affect which rows are dropped, so they can be pruned.
    raw = load_table(spark, data_dir, "shipments").select(*variables)
    stages = {"raw": raw, "cleaned": cleaning.clean(raw).rows}
    profiles = {
        name: profile_against_target(df, variables, OUTCOME)
        for name, df in stages.items()
    }
    return union_with_label(profiles, "stage")


def _read_last_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    default_paths = candidate_paths(folder, CLEANED_CSV, CLEANED_PARQUET)
    written_paths = read_report(spark, folder, "cleaning").get("written", [])
    # A moved or manually populated folder has no report listing its tables, so use the defaults.
    paths = written_paths if set(default_paths) & set(written_paths) else default_paths
    return read_first_table(spark, sorted(paths, key=is_parquet, reverse=True))
