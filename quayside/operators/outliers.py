"""Interquartile range (IQR) outlier fences, computed sequentially, iteratively or in one scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, isnull, lit, when

from quayside.functions.expressions import all_of, any_of
from quayside.operators.columns import aggregate_per_column, present
from quayside.operators.quantiles import Number, quantiles
from quayside.rules import IQR_MULTIPLIER, OUTLIER_COLUMNS


@dataclass(frozen=True)
class Fence:
    """A column's IQR fence over ``rows_in`` rows. The quartiles are None if it had no values."""

    column: str
    rows_in: int
    q1: Number | None
    q3: Number | None
    width: float = IQR_MULTIPLIER

    @property
    def low(self) -> float | None:
        """The smallest value that is not an outlier."""
        return None if self.q1 is None else self.q1 - self.width * (self.q3 - self.q1)

    @property
    def high(self) -> float | None:
        """The largest value that is not an outlier."""
        return None if self.q3 is None else self.q3 + self.width * (self.q3 - self.q1)

    def below(self) -> Column:
        """Return a predicate for rows below the lower bound."""
        return col(self.column) < lit(self.low)

    def above(self) -> Column:
        """Return a predicate for rows above the upper bound."""
        return col(self.column) > lit(self.high)


def compute_fences(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    width: float = IQR_MULTIPLIER,
    rank_error: float | None = None,
) -> list[Fence]:
    """Compute a fence over all rows for each of ``columns`` present in ``df``, in one scan."""
    quartiles = quantiles(df, present(df, columns), (0.25, 0.75), rank_error)
    return [
        Fence(name, q.present + q.missing, *q.values, width)
        for name, q in quartiles.items()
    ]


def compute_cascade_fences(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    width: float = IQR_MULTIPLIER,
    rank_error: float | None = None,
) -> list[Fence]:
    """Compute fences column by column, each over the rows within all preceding fences."""
    fences: list[Fence] = []
    for column in columns:
        fences += compute_fences(
            df.filter(within_fences(fences)), [column], width, rank_error
        )
    return fences


def compute_fences_until_stable(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    width: float = IQR_MULTIPLIER,
) -> list[list[Fence]]:
    """Repeat the cascade until a full pass removes no rows, and return the fences of each pass.

    Every pass filters the original input by one range per column, so the query plan does not grow.
    """
    passes: list[list[Fence]] = []
    any_removed = True
    while any_removed:
        remaining_df = df.filter(
            within_fences([fence for fences in passes for fence in fences])
        )
        fences, any_removed = _cascade_with_lookahead(
            remaining_df, present(df, columns), width
        )
        passes.append(fences)
    return passes


def within_fences(fences: Sequence[Fence]) -> Column:
    """Return a predicate for rows within all fences. A fence without quartiles accepts even nulls."""
    bounds: dict[str, tuple[float, float]] = {}
    for fence in fences:
        if fence.q1 is not None:
            low, high = bounds.get(fence.column, (fence.low, fence.high))
            bounds[fence.column] = max(low, fence.low), min(high, fence.high)
    return all_of(col(name).between(low, high) for name, (low, high) in bounds.items())


def rows_out(fences: Sequence[Fence], final_count: int) -> list[int]:
    """Return the row count after each cascade step, given the count after the last step."""
    return [*[fence.rows_in for fence in fences], final_count][1:]


def removal_report(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per cascade step, counting the rows dropped as null, too low or too high."""
    columns = [fence.column for fence in fences]

    def build_step_metrics(name: str) -> dict[str, Column]:
        index = columns.index(name)
        fence = fences[index]
        is_step_input = within_fences(fences[:index])
        data_type = df.schema[name].dataType
        return {
            "step": lit(index + 1),
            "rows_in": count_if(is_step_input),
            "q1": lit(fence.q1).cast(data_type),
            "q3": lit(fence.q3).cast(data_type),
            "lower_bound": lit(fence.low).cast("double"),
            "upper_bound": lit(fence.high).cast("double"),
            "removed_null": count_if(
                is_step_input & isnull(name) & (fence.q1 is not None)
            ),
            "removed_low": count_if(is_step_input & fence.below()),
            "removed_high": count_if(is_step_input & fence.above()),
            "rows_out": count_if(within_fences(fences[: index + 1])),
        }

    steps = aggregate_per_column(df, columns, build_step_metrics, label="column_name")
    return steps.select("step", *steps.drop("step").columns)


def flag_outliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return rows outside any fence, naming those in ``outlier_columns``. Nulls are not outliers."""
    conditions = {fence.column: fence.below() | fence.above() for fence in fences}
    names = concat_ws(
        ",", *[when(is_outlier, name) for name, is_outlier in conditions.items()]
    )
    return df.filter(any_of(conditions.values())).withColumn("outlier_columns", names)


def _cascade_with_lookahead(
    df: DataFrame, columns: list[str], width: float
) -> tuple[list[Fence], bool]:
    """Return a cascade's fences and whether any step removes rows.

    Optimised for cascades where few steps do: one scan computes the quantiles for all remaining
    steps, and they are valid up to and including the first step that removes a row.
    """
    fences: list[Fence] = []
    any_removed = False
    while remaining_columns := columns[len(fences) :]:
        for name, q in quantiles(
            df.filter(within_fences(fences)), remaining_columns, (0, 0.25, 0.75, 1)
        ).items():
            min_value, q1, q3, max_value = q.values
            fence = Fence(name, q.present + q.missing, q1, q3, width)
            fences.append(fence)
            if q.present and (
                q.missing or min_value < fence.low or max_value > fence.high
            ):
                any_removed = True
                break
    return fences, any_removed
