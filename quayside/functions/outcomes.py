"""Column expressions for known outcomes, valid scores and late-delivery predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from quayside.rules import DECISION_THRESHOLD
from quayside.schema import LATE, ON_TIME, OUTCOME


def has_outcome() -> Column:
    """Check whether the outcome label is either on time or late."""
    return col(OUTCOME).isin(ON_TIME, LATE)


def has_score() -> Column:
    """Check whether ``probability`` is in [0, 1]. NaN fails: Spark sorts it above all numbers."""
    return col("probability").between(0, 1)


def predicts_late(probability_col: str = "probability") -> Column:
    """Check whether the late-delivery probability exceeds the decision threshold."""
    return col(probability_col) > DECISION_THRESHOLD


def prediction() -> Column:
    """Return the predicted label: 1 for late and 0 for on time."""
    return predicts_late().cast("int")
