"""A user's own settings for cleaning and publishing; ``example_settings.toml`` shows the format."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any, Self

from quayside.rules import Bands, CleaningRules, QualityLimits, RangeRule

EXAMPLE_SETTINGS = Path(__file__).with_name("example_settings.toml")


class SettingsError(ValueError):
    """Raised when the settings cannot be read, or contain unknown keys or invalid values."""


@dataclass(frozen=True)
class Locations:
    """Path overrides for a job's input data, cleaned data and published tables."""

    data: str | Sequence[str] | None = None
    cleaned: str | None = None
    tables: str | None = None


@dataclass(frozen=True)
class Settings:
    """User-configurable options for a run. ``table_names`` renames published tables."""

    cleaning: CleaningRules = CleaningRules()
    quality: QualityLimits = QualityLimits()
    locations: Locations = Locations()
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> Self:
        """Load settings from a TOML file, using defaults for omitted keys."""
        try:
            return cls._from_sections(
                **tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"cannot use {path}: {error}") from error

    @classmethod
    def _from_sections(
        cls,
        cleaning: Mapping[str, Any] | None = None,
        quality: Mapping[str, Any] | None = None,
        locations: Mapping[str, Any] | None = None,
        table_names: Mapping[str, str] | None = None,
    ) -> Self:
        return cls(
            _parse_cleaning_rules(dict(cleaning or {})),
            QualityLimits(**quality or {}),
            Locations(**locations or {}),
            table_names or {},
        )


def _parse_cleaning_rules(overrides: dict[str, Any]) -> CleaningRules:
    defaults = CleaningRules()
    ranges = {rule.column: rule for rule in defaults.ranges}
    for column, limits in dict(overrides.pop("ranges", {})).items():
        base_rule = ranges.get(column)
        ranges[column] = (
            replace(base_rule, **limits) if base_rule else RangeRule(column, **limits)
        )
    for name in overrides.keys() & {"weight_category", "cost_category"}:
        overrides[name] = _with_limits(getattr(defaults, name), overrides[name])
    return CleaningRules(ranges=tuple(ranges.values()), **overrides)


def _with_limits(bands: Bands, limits: Sequence[float]) -> Bands:
    if len(limits) != len(bands.limits) or list(limits) != sorted(limits):
        raise ValueError(
            f"{', '.join(bands.labels)} need {len(bands.limits)} ascending limits"
        )
    return replace(bands, limits=tuple(zip(bands.labels, limits)))
