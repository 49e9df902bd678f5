"""Three feature encoders that convert shipments into feature vectors.

Categories are encoded with lookup tables instead of MLlib's ``StringIndexer``, which would collect
every distinct string in a single process.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from quayside.functions.expressions import explode_records, alias_columns
from quayside.functions.measures import stddev
from quayside.ml.vectors import sparse_vector
from quayside.operators.codes import CodeBook, fit_code_book, measure_entries
from quayside.operators.columns import (
    aggregate_per_column,
    present,
    value_counts,
    with_attributes,
)
from quayside.schema import CATEGORICALS, ID, LATE, NUMERICS, OUTCOME, SHORT_NAMES
from quayside.sources import files
from quayside.workspace import checkpoint, run_concurrently

# Fold number for held-out rows, which are not used to fit a ``TargetEncoder``.
HELD_OUT = 0

# Weight of the prior, in rows, when smoothing a category's late rate towards the global rate.
_SMOOTHING_ROWS = 20


class Encoder(Protocol):
    """Interface for feature encoders that can be saved with the model that uses them."""

    @property
    def slots(self) -> dict[str, int]:
        """The number of vector slots for each input column, in vector order."""

    def vectorise(self, shipments: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with missing numeric values as NaN."""

    def compact(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` as an array, with one category code per one-hot block."""

    def save(self, directory: str) -> None:
        """Save the fitted state."""

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load a saved encoder."""


class NumericEncoder:
    """Stateless encoder that uses the six unscaled numeric columns and the loyalty score."""

    slots = dict.fromkeys((*NUMERICS, "loyalty_score"), 1)

    def vectorise(self, shipments: DataFrame) -> DataFrame:
        """Add ``loyalty_score`` and ``features``."""
        return _assemble_vector(
            with_attributes(shipments, ["loyalty_score"]), list(self.slots)
        )

    def compact(self, shipments: DataFrame) -> DataFrame:
        """Add ``loyalty_score``, and ``features`` as an array."""
        return _assemble_array(
            with_attributes(shipments, ["loyalty_score"]), list(self.slots)
        )

    def save(self, directory: str) -> None:
        """Do nothing, as there is no state to save."""

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Return a new encoder, as there is no state to load."""
        return cls()


@dataclass(frozen=True)
class StandardEncoder:
    """Encodes one-hot categoricals followed by standardised numerics, skipping absent columns.

    Each one-hot block has one slot per value, by descending frequency, and a final slot for null
    and unseen values. ``scales`` holds each numeric column's mean and sample standard deviation.
    The outcome, if present, is indexed like a categorical column and becomes ``label``.
    """

    book: CodeBook
    scales: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, shipments: DataFrame) -> Self:
        """Fit the category codes and the scaling statistics, with one scan for each."""
        labelled_df = _with_string_label(shipments)
        moments = aggregate_per_column(
            shipments,
            present(shipments, NUMERICS),
            lambda name: {"mean": avg(name), "stddev": stddev(name)},
        )
        code_book, scales = run_concurrently(
            shipments.sparkSession,
            lambda: fit_code_book(
                labelled_df, present(labelled_df, (*CATEGORICALS, "label")), "frequency"
            ),
            moments.collect,
        )
        return cls(code_book, {name: (mean, std) for name, mean, std in scales})

    @property
    def blocks(self) -> dict[str, int]:
        """The one-hot block size of each categorical column."""
        return {
            name: default_code + 1
            for name, default_code in self.book.defaults.items()
            if name != "label"
        }

    @property
    def slots(self) -> dict[str, int]:
        """The number of vector slots for each input column, in vector order."""
        return self.blocks | dict.fromkeys(self.scales, 1)

    def vectorise(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` as a sparse MLlib vector, and ``label`` if the outcome is present."""
        encoded_df = self._coded(shipments)
        size = sum(self.slots.values())
        z_scores = enumerate(
            self._standard_scores().values(), start=size - len(self.scales)
        )
        entries = [(index, lit(1.0)) for index in self._places().values()]
        entries += [(lit(index), coalesce(z, lit(math.nan))) for index, z in z_scores]
        vectors_df = encoded_df.select("*", sparse_vector("features", size, entries))
        return vectors_df.drop(*[f"{name}_code" for name in self.blocks])

    def compact(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` as an array of category codes followed by z-scores."""
        code_columns = [f"{name}_code" for name in self.blocks]
        features = array(*code_columns, *self._standard_scores().values()).cast(
            "array<double>"
        )
        return (
            self.book.encode(shipments)
            .withColumn("features", features)
            .drop(*code_columns)
        )

    def short_form(self, shipments: DataFrame) -> DataFrame:
        """Return each vector as its size, each one-hot block's active index and the z-scores."""
        encoded_df = self._coded(shipments)
        size = lit(sum(self.slots.values()))
        output_columns = (
            {"vector_size": size} | self._places() | self._standard_scores()
        )
        return encoded_df.select(
            *present(encoded_df, (ID, "label")), *alias_columns(output_columns)
        )

    def array_form(self, shipments: DataFrame) -> DataFrame:
        """Return each vector as a dense array, with the row's count of ``unseen`` categories."""
        zero = lit(0.0)
        parts = []
        unseen_count = lit(0)
        for name, size in self.blocks.items():
            code, last_index = col(f"{name}_code"), size - 1
            parts += [
                array_repeat(zero, code),
                lit([1.0]),
                array_repeat(zero, last_index - code),
            ]
            unseen_count += (isnotnull(name) & (code == last_index)).cast("int")
        features = concat(*parts, array(*self._standard_scores().values()))
        return self._coded(shipments).select(
            ID, features.alias("features"), unseen_count.alias("unseen")
        )

    def save(self, directory: str) -> None:
        """Save the encoder to a directory, overwriting any existing encoder."""
        self.book.save(directory)
        files.write_json(
            self.book.entries.sparkSession, f"{directory}/scales.json", self.scales
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load a saved encoder."""
        return cls(
            CodeBook.load(spark, directory),
            files.read_json(spark, f"{directory}/scales.json"),
        )

    def _coded(self, shipments: DataFrame) -> DataFrame:
        if OUTCOME not in shipments.columns or "label" not in self.book.defaults:
            return self.book.encode(shipments)
        encoded_df = self.book.encode(_with_string_label(shipments))
        return encoded_df.withColumn("label", col("label_code").cast("double")).drop(
            "label_code"
        )

    def _places(self) -> dict[str, Column]:
        offsets = accumulate(self.blocks.values(), initial=0)
        return {
            f"{SHORT_NAMES.get(name, name)}_slot": offset + col(f"{name}_code")
            for name, offset in zip(self.blocks, offsets)
        }

    def _standard_scores(self) -> dict[str, Column]:
        def standardise(name: str) -> Column:
            mean, std = self.scales[name]
            return (col(name) - mean) / std if std else when(isnotnull(name), 0.0)

        return {f"z_{SHORT_NAMES[name]}": standardise(name) for name in self.scales}


@dataclass(frozen=True)
class TargetEncoder:
    """Target-encodes categories as centred late rates and passes the six numeric columns through.

    This gives trees a useful ordering for nominal features of any cardinality. Null is its own
    category, and unseen values are treated as average. Training rows use out-of-fold rates to
    prevent target leakage.
    """

    book: CodeBook

    @classmethod
    def fit(cls, train_df: DataFrame, num_folds: int) -> Self:
        """Fit the late rates on usable shipments with a ``fold`` from 1 to ``num_folds``."""
        fold_ids = range(HELD_OUT, num_folds + 1)
        count_exprs = {}
        for fold in fold_ids:
            is_out_of_fold = col("fold") != fold
            count_exprs[f"n{fold}"] = count_if(is_out_of_fold)
            count_exprs[f"late{fold}"] = count_if(
                is_out_of_fold & (col(OUTCOME) == LATE)
            )
        global_counts = train_df.agg(*alias_columns(count_exprs)).first()

        def compute_centred_rate(fold: int) -> Column:
            n = col(f"n{fold}")
            n_late = col(f"late{fold}")
            total_rows = float(global_counts[f"n{fold}"])
            total_late = float(global_counts[f"late{fold}"])
            return try_divide(
                n_late * total_rows - n * total_late, total_rows * (n + _SMOOTHING_ROWS)
            )

        codes = explode_records(
            {"fold": lit(fold), "code": compute_centred_rate(fold)} for fold in fold_ids
        )
        counts = value_counts(train_df, CATEGORICALS, **count_exprs)
        entries = checkpoint(counts.select("column_name", "value", codes))
        _, size_bytes = measure_entries(entries, CATEGORICALS)
        return cls(CodeBook(entries, dict.fromkeys(CATEGORICALS, 0.0), size_bytes))

    @property
    def slots(self) -> dict[str, int]:
        """The input columns in vector order, with one slot each."""
        return dict.fromkeys((*NUMERICS, *self.book.defaults), 1)

    def vectorise(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` to shipments that were not used to fit the encoder."""
        return self.vectorise_by_fold(shipments.withColumn("fold", lit(HELD_OUT))).drop(
            "fold"
        )

    def compact(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` as an array to shipments that were not used to fit the encoder."""
        return self.compact_by_fold(shipments.withColumn("fold", lit(HELD_OUT))).drop(
            "fold"
        )

    def vectorise_by_fold(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` using the out-of-fold rates for each row's ``fold``."""
        return self._by_fold(shipments, _assemble_vector)

    def compact_by_fold(self, shipments: DataFrame) -> DataFrame:
        """Add ``features`` as an array, using the out-of-fold rates for each row's ``fold``."""
        return self._by_fold(shipments, _assemble_array)

    def save(self, directory: str) -> None:
        """Save the encoder to a directory, overwriting any existing encoder."""
        self.book.save(directory)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load a saved encoder."""
        return cls(CodeBook.load(spark, directory))

    def _by_fold(
        self,
        shipments: DataFrame,
        assemble: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        code_columns = [f"{name}_code" for name in self.book.defaults]
        return assemble(
            self.book.encode(shipments, by=["fold"]), [*NUMERICS, *code_columns]
        ).drop(*code_columns)


def _with_string_label(shipments: DataFrame) -> DataFrame:
    if OUTCOME not in shipments.columns:
        return shipments
    return shipments.withColumn("label", col(OUTCOME).cast("string"))


def _assemble_vector(frame: DataFrame, columns: list[str]) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=columns, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(frame)


def _assemble_array(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Add the same values as ``_assemble_vector`` as an array, avoiding a vector per row."""
    entries = [coalesce(col(name).cast("double"), lit(math.nan)) for name in columns]
    return frame.withColumn("features", array(*entries))
