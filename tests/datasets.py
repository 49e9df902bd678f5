"""Small test datasets. All rows, including the malformed text, are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.schema import (
    CATEGORICALS,
    EXPORT_HEADERS,
    LINE_SCHEMA,
    NUMERICS,
    OUTCOME,
    SCORE_SCHEMA,
    SHIPMENT_COLUMNS,
    SHIPMENT_SCHEMA,
    UPDATE_SCHEMA,
)

Record = dict[str, Any]

SCHEMAS = {
    "shipments": SHIPMENT_SCHEMA,
    "train_shipments": SHIPMENT_SCHEMA,
    "test_shipments": SHIPMENT_SCHEMA,
    "pending_shipments": StructType(SHIPMENT_SCHEMA.fields[:-1]),
    "shipment_updates": UPDATE_SCHEMA,
    "shipment_csv_lines": LINE_SCHEMA,
    "model_scores": SCORE_SCHEMA,
}
HEADER = ",".join(EXPORT_HEADERS)
START = datetime(2025, 1, 1, tzinfo=UTC)

EDGE_CASE_STRINGS = [
    *(
        "",
        "  ",
        " a1 ",
        "A1\t",
        "\u00a0A1",
        "SHIPPING",
        " Air",
        "truck ",
        "HIGH ",
        "NaN",
        "null",
    ),
    *(
        "é07",
        "e\u030107",
        "航空",
        "\uffee",
        "\U0001f4e6",
        "a_b",
        "#1",
        "\\",
        '\\"',
        "it's",
        '""',
    ),
    *("two\nlines", "two\r\nlines", "a\rb", 'say "no", twice', "long " * 1200),
]
EDGE_CASE_NUMBERS = [
    0,
    -1,
    -70_000,
    99,
    150,
    65_536,
    65_537,
    3_000_000,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"',
        '"""',
        '""""',
        '"a,b"',
        '"a""b"',
        'a"b',
        '"a"b',
        ' "a"',
        '"7"',
        "NA",
        " 7",
    ),
    *("+7", "-0", "007", "3.0", "3.", ".5", "1e3", "\u0663"),
    *("2147483647", "2147483648", "-2147483648", "-2147483649"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
        "x" * 20_000,
        "a,b",
        "\\",
    ),
]


def shipment(shipment_id: int = 1, **overrides: Any) -> Record:
    """Build a valid shipment record with the given ID and optional column overrides."""
    values = (shipment_id, "A1", "Ship", 3, 3, 200, 4, "low", "F", 5, 3000, 0)
    return dict(zip(SHIPMENT_COLUMNS, values, strict=True)) | overrides


def update(
    update_id: int, shipment_id: int, hour: int | None, day: int = 0, **overrides: Any
) -> Record:
    """Build a shipment update; `hour` and `day` offset event_time and received_at from START."""
    event_time = None if hour is None else START + timedelta(hours=hour)
    timestamps = {"event_time": event_time, "received_at": START + timedelta(days=day)}
    return {"update_id": update_id, **timestamps, **shipment(shipment_id, **overrides)}


def random_shipment(
    rng: random.Random, shipment_id: int, faults: float = 0.0
) -> Record:
    """Generate a shipment that is more likely to be late if its discount is high or weight low."""
    discount = rng.randint(0, 40)
    weight = rng.randint(500, 7000)
    record = shipment(
        shipment_id,
        warehouse_block=rng.choice(["A1", "A1", "B2", "C3"]),
        mode_of_shipment=rng.choice(["Ship", "Ship", "Road", "Flight"]),
        customer_care_calls=rng.randint(1, 7),
        customer_rating=rng.randint(1, 5),
        cost_of_product=int(rng.lognormvariate(5, 0.5)),
        prior_purchases=rng.randint(0, 9),
        product_importance=rng.choice(["low", "medium", "high"]),
        gender=rng.choice("FM"),
        discount_offered=discount,
        weight_in_gms=weight,
        reached_on_time=int(
            rng.random() < 0.1 + 0.4 * (discount > 20) + 0.4 * (weight < 3500)
        ),
    )
    edge_cases = dict.fromkeys(CATEGORICALS, EDGE_CASE_STRINGS) | dict.fromkeys(
        NUMERICS, EDGE_CASE_NUMBERS
    )
    for column, values in (edge_cases | {OUTCOME: [2, -1]}).items():
        if rng.random() < faults:
            record[column] = rng.choice([None, rng.choice(values)])
    return record


def random_shipments(
    count: int, first_id: int = 0, faults: float = 0.0
) -> list[Record]:
    """Generate deterministic pseudorandom shipments with consecutive IDs."""
    rng = random.Random(first_id)
    return [random_shipment(rng, first_id + index, faults) for index in range(count)]


def csv_line(record: Record, quote_all: bool = False) -> str:
    """Serialize a record as a CSV line."""
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record.values())
    return buffer.getvalue()


def fuzzed_lines(rng: random.Random, count: int) -> list[str]:
    """Generate CSV lines, about half of which contain edge-case fields or are truncated."""
    lines = []
    for shipment_id in range(count):
        fields = csv_line(
            random_shipment(rng, shipment_id), quote_all=rng.random() < 0.2
        ).split(",")
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        line = ",".join(fields)
        lines.append(line[: rng.randrange(len(line))] if rng.random() < 0.05 else line)
    return lines


def numbered_lines(files: dict[str, list[str]]) -> list[Record]:
    """Convert files to shipment_csv_lines records with 1-based line numbers."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[Record]]:
    """Build tables with nulls, ties, outliers, malformed text and a hot key in a third of rows."""
    rng = random.Random(7)

    def sample_skewed_id() -> int:
        return 13 if rng.random() < 1 / 3 else rng.randrange(2500)

    shipments = [
        random_shipment(rng, sample_skewed_id(), faults=0.1) for _ in range(2000)
    ]
    updates = [
        {
            "update_id": update_id,
            "event_time": rng.choice(
                [None, *[START + timedelta(hours=rng.randrange(60))] * 9]
            ),
            "received_at": START
            + timedelta(days=rng.choice([0, 1, 1, 2, 8, 9, 30]), seconds=offset),
            **random_shipment(rng, sample_skewed_id(), faults=0.1),
        }
        for update_id, offset in enumerate(rng.choices([0, 43_200, 86_399], k=1200))
    ]
    edge_case_scores = [
        None,
        float("nan"),
        float("inf"),
        -0.1,
        1.1,
        0.0,
        0.5,
        0.5,
        1.0,
        1e-300,
    ]
    scores = [
        {
            "id": sample_skewed_id(),
            "model_name": model,
            "probability": rng.choice(
                [rng.choice(edge_case_scores), *[round(rng.random(), digits)] * 4]
            ),
            OUTCOME: rng.choice(outcomes),
        }
        for model, digits, outcomes, count in (
            ("fine", 12, [0, 0, 1, 1, 1, None, 2], 900),
            ("Fine ", 1, [0, 1], 500),
            ("only late", 2, [1], 40),
            ("only on time", 2, [0], 40),
            ("unlabelled", 2, [None], 10),
        )
        for _ in range(count)
    ]
    lines = fuzzed_lines(rng, 900)
    files = {
        "big.csv": [
            "\ufeff" + HEADER,
            *lines[:800],
            "",
            "   ",
            "\t",
            HEADER,
            *lines[:20],
        ],
        "a b+c%.csv": [HEADER, *lines[800:], "," * 11, "," * 12],
        "headless.csv": [csv_line(shipment(1)), csv_line(shipment(2**40))],
        "bare.csv": [HEADER],
    }
    return {
        "shipments": [*shipments, *shipments[:60], *[shipments[0]] * 40, {"id": 9000}],
        "train_shipments": random_shipments(600, 10_000, faults=0.05),
        "test_shipments": random_shipments(200, 20_000, faults=0.1),
        "pending_shipments": random_shipments(100, 30_000, faults=0.2),
        "shipment_updates": updates + rng.sample(updates, 150),
        "shipment_csv_lines": numbered_lines(files),
        "model_scores": scores + scores[:50],
    }


def make_sparse_tables() -> dict[str, list[Record]]:
    """Build tiny tables with columns that are constant, all null, or have one non-null value."""
    null_fields = {
        "warehouse_block": None,
        "customer_rating": None,
        "cost_of_product": None,
    }
    rows = [
        shipment(
            1,
            **null_fields | {"cost_of_product": 0},
            weight_in_gms=70_001,
            prior_purchases=-1,
        ),
        shipment(
            2,
            **null_fields,
            weight_in_gms=80_000,
            prior_purchases=1,
            mode_of_shipment="road",
        ),
        shipment(
            3,
            **null_fields,
            weight_in_gms=95_000,
            prior_purchases=0,
            mode_of_shipment=None,
        ),
        {"id": 4, OUTCOME: 1},
    ]
    return {
        "shipments": rows,
        "train_shipments": rows,
        "test_shipments": [shipment(5)],
        "pending_shipments": [shipment(6), {"id": 7}],
        "shipment_updates": [update(1, 4, hour=None, **null_fields)],
        "shipment_csv_lines": numbered_lines({"one.csv": [HEADER, "," * 11]}),
        "model_scores": [{"id": 1, "model_name": "", "probability": 0.5, OUTCOME: 1}],
    }


def write_parquet_file(path: Path, table: str, rows: list[Record]) -> None:
    """Write rows to one Parquet file using the table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_stream_batch(
    data_dir: Path, table: str, batch_id: int, rows: list[Record]
) -> None:
    """Add a numbered part file to a streaming source table."""
    write_parquet_file(
        data_dir / f"{table}.parquet" / f"part-{batch_id}.parquet", table, rows
    )


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Write each table as Parquet and return the data directory path."""
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_exports(
    data_dir: Path, files: dict[str, list[str]], line_end: str = "\n"
) -> str:
    """Write each file's lines under shipment_exports and return the data directory path."""
    Path(data_dir, "shipment_exports").mkdir(parents=True, exist_ok=True)
    for file_name, lines in files.items():
        text = "".join(line + line_end for line in lines)
        Path(data_dir, "shipment_exports", file_name).write_bytes(text.encode())
    return str(data_dir)


def read_exports(data_dir: str) -> dict[str, list[str]]:
    """Read the shipment_csv_lines table and group its lines by file name."""
    files: dict[str, list[str]] = {}
    for record in read_records(data_dir, "shipment_csv_lines"):
        files.setdefault(record["file_name"], []).append(record["line_text"])
    return files


def non_null_values(rows: list[Record], column: str) -> list:
    """Return the non-null values of a column."""
    return [row[column] for row in rows if row[column] is not None]


def read_records(data_dir: str, table: str) -> list[Record]:
    """Read a Parquet table from a data directory as a list of records."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
