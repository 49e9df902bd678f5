"""Tests for cleaning and publishing with custom settings."""

from pathlib import Path

import pytest

from quayside import cli
from quayside.plans import cleaning, cleaning_sql, stages
from quayside.rules import CleaningRules, RangeRule
from quayside.settings import Settings, SettingsError
from quayside.sources.tables import load_table, read_csv
from tests.comparing import assert_matches_sql, assert_same_rows, load_report
from tests.datasets import shipment, write_tables


def test_example_settings_report_row_and_repair_counts(spark, tmp_path):
    rows = [
        shipment(1, weight_in_gms=1000, cost_of_product=150, discount_offered=51),
        shipment(
            2, weight_in_gms=2000, discount_offered=None, product_importance="high"
        ),
        shipment(3, weight_in_gms=2001, cost_of_product=251, discount_offered=60),
        shipment(
            4, weight_in_gms=2500, cost_of_product=250, discount_offered=70, gender=None
        ),
        shipment(5, weight_in_gms=2500, discount_offered=50, prior_purchases=51),
        shipment(6, weight_in_gms=3000, cost_of_product=250, discount_offered=None),
        shipment(7, weight_in_gms=6000, discount_offered=None),
        shipment(8, weight_in_gms=6001, discount_offered=None),
    ]
    counts = {
        "rows": {"input": 8, "cleaned": 7},
        "missing": {"discount_offered": 4, "gender": 1},
        "repaired": {"discount_offered": 7, "prior_purchases": 1},
        "removed": {"weight_in_gms": 1},
        "weight_category": {"Light": 2, "Medium": 4, "Heavy": 1},
        "cost_category": {"Low": 1, "Medium": 5, "High": 1},
        "high_maintenance": {"0": 6, "1": 1},
    }
    actual = stages.run_example_settings(
        spark, write_tables(tmp_path, shipments=rows)
    ).collect()
    expected = [
        (part, item, n, 12.5 * n) for part in counts for item, n in counts[part].items()
    ]
    assert len({row[:2] for row in actual}) == len(actual) == 32
    assert_same_rows([row for row in actual if row.n], expected)


def test_empty_input_reports_zero_counts_and_null_percentages(spark, empty_dir):
    actual = stages.run_example_settings(spark, empty_dir).collect()
    assert [row[2:] for row in actual] == [(0, None)] * 32


def test_settings_file_overrides_only_specified_defaults(spark, odd_dir, tmp_path, out):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        quality.min_records = 1000000
        table_names.by_route = "route_kpis"
        locations = {{ data = "{odd_dir}", cleaned = "{tmp_path}/tidy", tables = "{tmp_path}/kpi" }}
        """)
    args = [
        "--data",
        f"{out}/absent",
        "--output",
        out,
        "--settings",
        str(settings_path),
    ]
    assert cli.main(["run_from_settings", *args]) == 0
    cleaned_df = read_csv(spark, f"{tmp_path}/tidy/{cleaning.CLEANED_CSV}")
    assert_matches_sql(cleaned_df, odd_dir, cleaning_sql.CLEANED_SHIPMENTS)
    assert load_report(out, "quality") == {"passed": False, "failed": ["min_records"]}
    tables = {path.stem for path in Path(tmp_path, "kpi").iterdir()}
    assert {"route_kpis", "summary"} <= tables and "by_route" not in tables


def test_cleaning_accepts_rules_from_python_and_cli(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, shipments=[shipment()])
    rule = RangeRule("customer_rating", maximum=2, default=1)
    settings = Settings(CleaningRules(ranges=(rule,)))
    assert (
        cleaning.clean_shipments(spark, data_dir, settings=settings)
        .first()
        .customer_rating
        == 1
    )

    Path(tmp_path, "own.toml").write_text(
        "cleaning.ranges.customer_care_calls.maximum = 2"
    )
    args = ["--data", data_dir, "--output", out, "--settings", f"{tmp_path}/own.toml"]
    assert cli.main(["clean_shipments", *args]) == 0
    assert load_table(spark, out, "cleaned_shipments").first().customer_care_calls == 2


@pytest.mark.parametrize(
    "text",
    [
        "not a setting",
        "cleening.outlier_factor = 3",
        "cleaning.factor = 3",
        "cleaning.weight_category = [5000, 1000]",
        "cleaning.ranges.prior_purchases.maximum = 50",
    ],
)
def test_invalid_settings_raise_settings_error(tmp_path, text):
    Path(tmp_path, "own.toml").write_text(text)
    with pytest.raises(SettingsError, match="own.toml"):
        Settings.from_file(tmp_path / "own.toml")
