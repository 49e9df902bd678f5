"""Pearson correlation matrices in long format, and rankings derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bround,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    isnull,
    lit,
    max_by,
    regr_count,
    rint,
    sequence,
    struct,
    when,
)

from quayside import rules
from quayside.functions.derived import band
from quayside.functions.expressions import first_match, alias_columns
from quayside.functions.measures import correlation_from_covariance, pearson
from quayside.operators.codes import Coding, fit_code_book
from quayside.operators.columns import (
    nan_as_null,
    aggregate_per_column,
    create_local_dataframe,
    text_columns,
    union_all,
)
from quayside.operators.lookup import join_lookup
from quayside.operators.ordering import rank_small_table
from quayside.workspace import checkpoint, run_concurrently

# Variance below this fraction of the mean square is rounding error; the column counts as constant.
_NOISE_TOLERANCE = 1e-13
# Round correlations before ranking and grading so floating-point error cannot affect the result.
_RANKING_DECIMALS = 12

# Per-group sums for variables i and j after shifting their origins by dx and dy.
_PAIR_SUMS = {
    "n": "n",
    "x": "sums[i] + n * dx",
    "y": "sums[j] + n * dy",
    "xx": "products[i][i] + 2 * dx * sums[i] + n * (dx * dx)",
    "yy": "products[j][j] + 2 * dy * sums[j] + n * (dy * dy)",
    "xy": "products[greatest(i, j)][least(i, j)] + (dx * sums[j] + dy * sums[i]) + n * (dx * dy)",
}


def correlation_matrix(
    df: DataFrame,
    variables: Sequence[str],
    encoding: Coding,
    complete_rows: bool = False,
) -> DataFrame:
    """Return ``feature1``, ``feature2``, ``n`` and ``correlation`` for each ordered variable pair.

    String columns are encoded, so they are never missing. Missing values are handled by pairwise
    deletion, or by listwise deletion if ``complete_rows`` is set.

    Rows are aggregated once, grouped by null mask. Each pair then sums the groups in which both of
    its variables are present, which avoids a null check per pair and row.
    """
    group_sums = _sums_by_null_mask(
        nan_as_null(df.select(*variables)), encoding, complete_rows
    )
    n, x, y, xx, yy, xy = map(col, _PAIR_SUMS)
    scatter_x = n * xx - x * x
    scatter_y = n * yy - y * y
    is_defined = (scatter_x > _NOISE_TOLERANCE * n * xx) & (
        scatter_y > _NOISE_TOLERANCE * n * yy
    )
    correlation = when(
        is_defined, correlation_from_covariance(n * xy - x * y, scatter_x, scatter_y)
    )
    names = lit(list(variables))
    return (
        _sums_by_pair(group_sums, len(variables))
        .select(get(names, "i"), get(names, "j"), n, correlation)
        .toDF("feature1", "feature2", "n", "correlation")
    )


def target_correlations(
    df: DataFrame, variables: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each numeric variable's correlation with the target, per group.

    ``total`` is the group's row count; the correlation uses the ``n`` rows that have both values.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "total": count("*"),
            "n": regr_count(name, target),
            "correlation": pearson(name, target),
        }

    return aggregate_per_column(nan_as_null(df), variables, build_aggregates, by=by)


def select_target_correlations(matrix: DataFrame, target: str) -> DataFrame:
    """Select each ``feature`` and its ``correlation`` with the target, excluding the target."""
    target_rows = matrix.filter(
        (col("feature2") == target) & (col("feature1") != target)
    )
    return target_rows.select(col("feature1").alias("feature"), "correlation")


def abs_correlation_desc(decimals: int = _RANKING_DECIMALS) -> Column:
    """Return a sort expression for descending absolute correlation, with nulls last."""
    return F.round(F.abs("correlation"), decimals).desc_nulls_last()


def with_grades(correlations: DataFrame, tiebreak_col: str) -> DataFrame:
    """Add ``strength``, ``importance_level`` and ``position``; ``tiebreak_col`` breaks ties."""
    abs_corr = F.round(F.abs("correlation"), _RANKING_DECIMALS)
    cases = ((abs_corr < limit, label) for label, limit in rules.CORRELATION_STRENGTHS)
    grades = {
        "strength": when(
            abs_corr.isNotNull(), first_match(cases, rules.STRONGEST_CORRELATION)
        ),
        "importance_level": when(
            abs_corr.isNotNull(), band(rules.CORRELATION_IMPORTANCE, abs_corr)
        ),
    }
    return rank_small_table(
        correlations.withColumns(grades), abs_correlation_desc(), tiebreak_col
    )


def graded_correlations(
    df: DataFrame, variables: Sequence[str], target: str
) -> DataFrame:
    """Compute ``target_correlations`` over all rows, then grade and rank them."""
    return with_grades(
        target_correlations(df, variables, target).drop("total"), "variable"
    )


def top_pairs(matrix: DataFrame, variables: Sequence[str], limit: int) -> DataFrame:
    """Return the most strongly correlated unique pairs, breaking ties by ``variables`` order."""
    names = lit(list(variables))
    index1, index2 = (
        array_position(names, col(column)) for column in ("feature1", "feature2")
    )
    sort_order = (abs_correlation_desc(), index1, index2)
    pairs = matrix.filter((index1 < index2) & isnotnull("correlation"))
    ranked = rank_small_table(pairs.orderBy(*sort_order).limit(limit), *sort_order)
    return ranked.select("position", "feature1", "feature2", "correlation")


def with_relevance(matrix: DataFrame, target: str) -> DataFrame:
    """Add a ``kept`` flag and, for kept pairs, the ``rounded`` correlation.

    ``kept`` is false if either variable has a negligible correlation with the target.
    """
    is_negligible = F.abs("correlation") <= rules.NEGLIGIBLE_CORRELATION

    def is_relevant(key: str, other: str) -> Column:
        return (
            count_if((col(other) == target) & is_negligible).over(
                Window.partitionBy(key)
            )
            == 0
        )

    both_relevant = is_relevant("feature1", "feature2") & is_relevant(
        "feature2", "feature1"
    )
    flagged = matrix.withColumn("kept", both_relevant)
    return flagged.withColumn("rounded", when(col("kept"), bround("correlation", 2)))


def rank_by_signed_correlation(matrix: DataFrame, target: str) -> DataFrame:
    """Rank features by descending rounded target correlation, excluding negligible ones."""
    relevant = (
        select_target_correlations(matrix, target)
        .filter(F.abs("correlation") > rules.NEGLIGIBLE_CORRELATION)
        .withColumn("correlation", bround("correlation", 2))
    )
    return rank_small_table(relevant, desc("correlation"), "feature")


def top_and_bottom(ranking: DataFrame, limit: int) -> DataFrame:
    """Return the top and bottom rows of a small ranking, labeled by ``side``; they may overlap."""
    position = col("position")
    is_top = position <= limit
    is_bottom = position > col("last") - limit
    sides = explode(array(when(is_top, "top"), when(is_bottom, "bottom")))
    return (
        ranking.withColumn("last", F.max(position).over(Window.partitionBy()))
        .select(sides.alias("side"), *ranking.columns)
        .dropna(subset="side")
    )


def _sums_by_null_mask(
    df: DataFrame, encoding: Coding, complete_rows: bool
) -> DataFrame:
    """Compute the count, sums and lower-triangular cross-product sums per null bitmask.

    Values are centered on ``origins`` close to their group's means for numerical stability.
    """
    names, categorical = df.columns, text_columns(df)
    bits = {name: 2**bit for bit, name in enumerate(names) if name not in categorical}
    null_mask = sum(
        (isnull(name).cast("long") * bit for name, bit in bits.items()), lit(0)
    )
    masked = (df.dropna(subset=list(bits)) if complete_rows else df).withColumn(
        "gaps", null_mask
    )

    means = array(
        *[lit(0.0) if name in categorical else rint(avg(name)) for name in names]
    )
    encoded, origins = run_concurrently(
        df.sparkSession,
        lambda: (
            fit_code_book(df, categorical, encoding).encode(masked)
            if categorical
            else masked
        ),
        lambda: checkpoint(masked.groupBy("gaps").agg(means.alias("origins"))),
    )
    value_cols = [f"{name}_code" if name in categorical else name for name in names]
    centered = {
        f"x{i}": col(name) - get("origins", i) for i, name in enumerate(value_cols)
    }
    products = [
        array(*[expr(f"sum(x{i} * x{j})") for j in range(i + 1)])
        for i in range(len(names))
    ]
    return (
        join_lookup(encoded, origins, ["gaps"])
        .select("gaps", *alias_columns(centered))
        .groupBy("gaps")
        .agg(
            count("*").alias("n"),
            array(*map(F.sum, centered)).alias("sums"),
            array(*products).alias("products"),
        )
        .join(origins, "gaps")
    )


def _sums_by_pair(group_sums: DataFrame, num_variables: int) -> DataFrame:
    """Compute ``_PAIR_SUMS`` per ``(i, j)`` pair, centered on the origins of its largest group."""
    # An all-null placeholder group adds nothing but ensures a row per pair when the input is empty.
    placeholder = create_local_dataframe(group_sums.sparkSession, [(-1,)], "gaps long")
    variable_index = explode(sequence(lit(0), lit(num_variables - 1)))
    both_present = getbit("gaps", "i") + getbit("gaps", "j") == 0
    shared_origins = max_by("origins", when(both_present, struct("n", "gaps")))
    sums = {
        name: F.sum(when(both_present, expr(expression)).otherwise(0))
        for name, expression in _PAIR_SUMS.items()
    }
    return (
        union_all([group_sums, placeholder])
        .withColumn("i", variable_index)
        .withColumn("j", variable_index)
        .withColumn("shared", shared_origins.over(Window.partitionBy("i", "j")))
        .selectExpr("*", "origins[i] - shared[i] AS dx", "origins[j] - shared[j] AS dy")
        .groupBy("i", "j")
        .agg(*alias_columns(sums))
    )
