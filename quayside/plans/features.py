"""Feature engineering jobs: derived attributes, encoding, vectorisation and train/test split."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside import rules
from quayside.functions.derived import ATTRIBUTES
from quayside.ml.encoders import StandardEncoder
from quayside.operators.codes import build_code_table
from quayside.operators.columns import present, with_attributes, with_export_headers
from quayside.operators.splitting import distribution_distances, split_exactly
from quayside.plans.cleaning import read_or_clean_shipments
from quayside.reporting import write_report
from quayside.schema import CATEGORICALS, ID
from quayside.sources.tables import Folders, load_table, write_csv, write_table
from quayside.workspace import run_concurrently, output_folder


def derive_shipment_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute all derived attributes for each raw shipment, without cleaning it first."""
    derived_df = with_attributes(load_table(spark, data_dir, "shipments"))
    return derived_df.select(ID, *present(derived_df, ATTRIBUTES))


def category_codes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build label encodings: frequency-ordered for models, alphabetical for correlations."""
    return build_code_table(load_table(spark, data_dir, "shipments"), CATEGORICALS)


def store_ml_dataset(
    cleaned_df: DataFrame, output_path: str
) -> tuple[StandardEncoder, int]:
    """Overwrite the saved encoder and feature vectors; return the encoder and the row count."""
    encoder = _fit_and_save_encoder(cleaned_df, f"{output_path}/encoder")
    vectors_df = encoder.vectorise(cleaned_df)
    ml_df = vectors_df.select(*present(vectors_df, (ID, "features", "label")))
    row_count = write_table(ml_df, f"{output_path}/ml_dataset.parquet")
    report_fields = {
        "schema": dict(ml_df.dtypes),
        "slots": encoder.slots,
        "rows": row_count,
    }
    write_report(cleaned_df.sparkSession, output_path, "ml_dataset", **report_fields)
    return encoder, row_count


def build_ml_dataset(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    cleaned_dir: Folders | None = None,
) -> DataFrame:
    """Write the cleaned shipments as labelled vectors of one-hot and standardised features.

    The shipments are cleaned first unless ``cleaned_dir`` contains them. Returns the vectors in
    compact form. The label is indexed by frequency, so 0.0 is whichever outcome is most frequent.
    """
    output_path = output_folder(spark, output_dir)
    cleaned_df = read_or_clean_shipments(spark, data_dir, output_path, cleaned_dir)
    encoder, _ = store_ml_dataset(cleaned_df, output_path)
    return encoder.short_form(cleaned_df)


def encode_pending_shipments(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Encode unlabelled shipments with an encoder fitted only on the training set."""
    train_df = load_table(spark, data_dir, "train_shipments")
    encoder = _fit_and_save_encoder(
        train_df, f"{output_folder(spark, output_dir)}/training_encoder"
    )
    return encoder.array_form(load_table(spark, data_dir, "pending_shipments"))


def split_train_test(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    train_size: int = rules.TRAIN_SIZE,
    test_size: int = rules.TEST_SIZE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Create a reproducible random split in the exact ratio of ``train_size`` to ``test_size``.

    Overwrites ``train_shipments.csv`` and ``test_shipments.csv``, which the model jobs can read.
    """
    output_path = output_folder(spark, output_dir)
    split = split_exactly(
        load_table(spark, data_dir, "shipments"), train_size, test_size, seed
    )

    def write_subset(subset: str) -> None:
        subset_df = with_export_headers(split.subset(subset).drop("draw"))
        write_csv(subset_df, f"{output_path}/{subset}_shipments.csv")

    run_concurrently(
        spark, partial(write_subset, "train"), partial(write_subset, "test")
    )
    write_report(
        spark,
        output_path,
        "split",
        train_rows=split.train_rows,
        test_rows=split.test_rows,
    )
    return split.rows.drop("draw")


def train_test_balance(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each column's distribution between the training and test sets."""
    train_df = load_table(spark, data_dir, "train_shipments").drop(ID)
    return distribution_distances(
        train_df, load_table(spark, data_dir, "test_shipments").drop(ID)
    )


def _fit_and_save_encoder(
    shipments_df: DataFrame, encoder_path: str
) -> StandardEncoder:
    """Fit and save an encoder, then reload it so that it matches what downstream jobs read."""
    StandardEncoder.fit(shipments_df).save(encoder_path)
    return StandardEncoder.load(shipments_df.sparkSession, encoder_path)
