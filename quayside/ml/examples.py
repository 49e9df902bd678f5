"""Selection of training examples, and deterministic row hashing for random sampling."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from quayside.functions.expressions import all_of
from quayside.functions.outcomes import has_outcome
from quayside.operators.splitting import row_hash
from quayside.schema import ID, NUMERICS, OUTCOME


def has_numeric_features() -> Column:
    """Check that all numeric features required by the models are non-null."""
    return all_of(map(isnotnull, NUMERICS))


def is_usable() -> Column:
    """Check whether a shipment can be used for training or testing."""
    return has_outcome() & has_numeric_features()


@dataclass(frozen=True)
class Examples:
    """Usable shipments, with counts of the usable and excluded rows.

    ``key`` is a column that uniquely identifies each row, used for fold assignment and sampling.
    """

    rows: DataFrame
    usable: int
    unusable: int = 0
    key: str = ID

    @classmethod
    def of(cls, shipments: DataFrame) -> Self:
        """Select and count the usable rows of a table with one row per id."""
        usable_count, total_count = shipments.select(
            count_if(is_usable()), count("*")
        ).first()
        return cls(
            shipments.filter(is_usable()), usable_count, total_count - usable_count
        )

    def drawn(self, encoded_df: DataFrame, seed: int) -> DataFrame:
        """Select the compact ``features``, outcome and ``fold``, and add a pseudorandom ``draw``.

        ``draw`` is a seeded hash of the row, independent of row order and cluster size, so the
        same seed produces the same trees on any cluster.
        """
        if not self.usable:
            raise ValueError("there are no usable shipments to learn from")
        sampling_hash = row_hash([self.key, *NUMERICS], seed).alias("draw")
        label = col(OUTCOME).cast("byte")
        fold = col("fold").cast("short")
        return encoded_df.select("features", label, fold, sampling_hash)
