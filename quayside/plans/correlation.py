"""Jobs that compute correlations between features and with the outcome."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from quayside import rules
from quayside.functions.spelling import unified_warehouse
from quayside.operators import correlation
from quayside.operators.cleaning import clean
from quayside.reporting import records, write_report
from quayside.schema import CATEGORICALS, NUMERICS, OUTCOME
from quayside.sources.tables import Folders, load_table, write_csv
from quayside.workspace import checkpoint, run_concurrently, output_folder

VARIABLES = (*NUMERICS, *CATEGORICALS, OUTCOME)
TOP_PAIRS = 10
TOP_FEATURES = 5


def complete_row_matrix(shipments: DataFrame) -> DataFrame:
    """Compute the correlation matrix over complete rows, indexing categories by frequency."""
    return correlation.correlation_matrix(
        shipments, VARIABLES, "frequency", complete_rows=True
    )


def pairwise_matrix(shipments: DataFrame) -> DataFrame:
    """Compute the correlation matrix with pairwise deletion, indexing categories alphabetically."""
    return correlation.correlation_matrix(shipments, VARIABLES, "alphabetical")


def correlate_cleaned_features(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the Pearson matrix of the cleaned features and the outcome, over complete rows.

    Reports the strongest pairs, and grades each feature's correlation with the outcome.
    """
    folder = output_folder(spark, output_dir)
    matrix = checkpoint(
        complete_row_matrix(clean(load_table(spark, data_dir, "shipments")).rows)
    )
    graded = correlation.with_grades(
        correlation.select_target_correlations(matrix, OUTCOME), "feature"
    )
    _, top_pairs, target_correlations = run_concurrently(
        spark,
        lambda: write_csv(
            matrix, f"{folder}/cleaned_correlations.csv", single_file=True
        ),
        lambda: records(correlation.top_pairs(matrix, VARIABLES, TOP_PAIRS)),
        lambda: records(
            graded.withColumn("absolute", F.abs("correlation")).drop("strength")
        ),
    )
    write_report(
        spark,
        folder,
        "cleaned_correlations",
        strongest_pairs=top_pairs,
        with_outcome=target_correlations,
    )
    return matrix


def analyse_target_correlations(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the training set's Pearson matrix, in full and filtered to outcome-correlated features.

    Falls back to the raw export if there is no training file.
    """
    folder = output_folder(spark, output_dir)
    shipments = load_table(spark, data_dir, "train_shipments", "shipments")
    matrix = checkpoint(correlation.with_relevance(pairwise_matrix(shipments), OUTCOME))
    full_matrix = matrix.drop("kept", "rounded")
    filtered_matrix = matrix.filter("kept").select("feature1", "feature2", "rounded")
    *_, ranking = run_concurrently(
        spark,
        lambda: write_csv(full_matrix, f"{folder}/correlations.csv", single_file=True),
        lambda: write_csv(
            filtered_matrix, f"{folder}/related_correlations.csv", single_file=True
        ),
        lambda: records(correlation.rank_by_signed_correlation(matrix, OUTCOME)),
    )
    top = ranking[:TOP_FEATURES]
    bottom = ranking[-TOP_FEATURES:]
    write_report(spark, folder, "correlations", ranking=ranking, top=top, bottom=bottom)
    return matrix


def target_correlation_strength(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Correlate each numeric column with the outcome and grade the strength."""
    raw = load_table(spark, data_dir, "shipments")
    return correlation.graded_correlations(raw, NUMERICS, OUTCOME)


def top_correlated_pairs(
    spark: SparkSession, data_dir: Folders, count: int = TOP_PAIRS
) -> DataFrame:
    """Find the most strongly correlated pairs of raw columns, over complete rows."""
    matrix = complete_row_matrix(load_table(spark, data_dir, "shipments"))
    return correlation.top_pairs(matrix, VARIABLES, count)


def strongest_target_correlations(
    spark: SparkSession, data_dir: Folders, count: int = TOP_FEATURES
) -> DataFrame:
    """Find the training features with the highest and lowest signed outcome correlations."""
    matrix = pairwise_matrix(load_table(spark, data_dir, "train_shipments"))
    return correlation.top_and_bottom(
        correlation.rank_by_signed_correlation(matrix, OUTCOME), count
    )


def late_drivers_by_warehouse(
    spark: SparkSession, data_dir: Folders, min_shipments: int = rules.MIN_GROUP_SIZE
) -> DataFrame:
    """Rank numeric columns by absolute correlation with late delivery, within each warehouse."""
    raw = load_table(spark, data_dir, "shipments").withColumn(
        "warehouse", unified_warehouse()
    )
    window = Window.partitionBy("warehouse").orderBy(
        correlation.abs_correlation_desc(6), "variable"
    )
    return (
        correlation.target_correlations(raw, NUMERICS, OUTCOME, by=["warehouse"])
        .filter(col("total") >= min_shipments)
        .drop("total")
        .withColumn("position", row_number().over(window))
    )
