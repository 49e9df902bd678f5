"""Declarative business rules. Operators use these as defaults, which callers can override."""

from dataclasses import dataclass

from quayside.schema import (
    CALLS,
    COST,
    DISCOUNT,
    IMPORTANCE,
    MODE,
    RATING,
    WAREHOUSE,
    WEIGHT,
)


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for a column, and the default that replaces out-of-range values."""

    column: str
    default: int
    minimum: int | None = None
    maximum: int | None = None


@dataclass(frozen=True)
class Bands:
    """Bin labels with inclusive upper bounds; larger values and nulls are labelled ``rest``."""

    limits: tuple[tuple[str, float], ...]
    rest: str

    @property
    def labels(self) -> list[str]:
        """All labels, from the lowest band to the highest."""
        return [*[label for label, _ in self.limits], self.rest]


@dataclass(frozen=True)
class QualityLimits:
    """Data-quality thresholds for an export or a subset of it."""

    min_records: int = 100
    max_missing_pct: int = 30


# Valid ranges of the numeric columns.
RANGE_RULES = (
    RangeRule(RATING, minimum=1, maximum=5, default=3),
    RangeRule(DISCOUNT, minimum=0, maximum=100, default=0),
    RangeRule(WEIGHT, minimum=1, default=1000),
    RangeRule(COST, minimum=1, default=100),
    RangeRule(CALLS, minimum=0, maximum=20, default=2),
)

# Canonical shipping modes with their lower-case aliases, and the importance levels.
MODE_SPELLINGS = {
    "Ship": ("ship", "shipping"),
    "Flight": ("flight", "air"),
    "Road": ("road", "truck"),
}
IMPORTANCE_LEVELS = ("low", "medium", "high")

# Cleaning bins weights into categories; the performance report uses its own, wider bands.
WEIGHT_CATEGORIES = Bands((("Light", 1000), ("Medium", 5000)), rest="Heavy")
WEIGHT_BANDS = Bands((("Light", 3000), ("Medium", 5500)), rest="Heavy")
COST_CATEGORIES = Bands((("Low", 100), ("Medium", 300)), rest="High")
DISCOUNT_LEVELS = Bands((("Low", 7), ("Medium", 20.5)), rest="High")

# A shipment is high-maintenance if it has at least this many calls and this importance level.
HIGH_MAINTENANCE_CALLS = 4
HIGH_MAINTENANCE_IMPORTANCE = "high"

# Categorical columns to impute (gender is never imputed), and the fallback value.
IMPUTED_CATEGORICALS = (WAREHOUSE, MODE, IMPORTANCE)
UNKNOWN_CATEGORY = "Unknown"

# Columns filtered for outliers, in the order applied, and the IQR multiplier for their bounds.
OUTLIER_COLUMNS = (CALLS, RATING, COST, WEIGHT)
IQR_MULTIPLIER = 1.5

QUALITY_LIMITS = QualityLimits()

# Maximum rank error of approximate quantiles, as a fraction of the number of values.
RANK_ERROR = 0.01

# A warehouse is only ranked if it has at least this many shipments.
MIN_GROUP_SIZE = 100

# Bins for absolute correlation. Upper bounds are exclusive for strength, inclusive for importance.
CORRELATION_STRENGTHS = (
    ("Very Weak", 0.1),
    ("Weak", 0.3),
    ("Moderate", 0.5),
    ("Strong", 0.7),
)
STRONGEST_CORRELATION = "Very Strong"
CORRELATION_IMPORTANCE = Bands((("Low", 0.3), ("Medium", 0.5)), rest="High")

# A feature is treated as unrelated to the outcome up to this absolute correlation.
NEGLIGIBLE_CORRELATION = 0.01

# Train/test split ratio, in rows per 10,999 shipments.
TRAIN_SIZE = 9999
TEST_SIZE = 1000

# A shipment is predicted late when its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

SEED = 42


@dataclass(frozen=True)
class CleaningRules:
    """User-configurable rules for the cleaning job."""

    ranges: tuple[RangeRule, ...] = RANGE_RULES
    weight_category: Bands = WEIGHT_CATEGORIES
    cost_category: Bands = COST_CATEGORIES
    high_maintenance_calls: int = HIGH_MAINTENANCE_CALLS
    outlier_factor: float = IQR_MULTIPLIER
