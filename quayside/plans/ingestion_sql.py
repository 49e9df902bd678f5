"""DuckDB SQL for the results of the ingestion jobs."""

from quayside.plans.common_sql import union
from quayside.schema import SHIPMENT_SCHEMA

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"][^,]*|)'] * 12)
_TYPES = [field.dataType.simpleString() for field in SHIPMENT_SCHEMA]
_CAPTURE_GROUPS = [f"f{position}" for position in range(1, 13)]


def _is_castable(expr: str, dtype: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {dtype}) IS NOT NULL)"


_FIRST_BAD_POSITION_CASES = " ".join(
    f"WHEN f[{position}] IS NOT NULL AND NOT {_is_castable(f'f[{position}]', dtype)} THEN {position}"
    for position, dtype in enumerate(_TYPES, start=1)
    if dtype != "string"
)

CLASSIFIED_LINES = f"""
WITH matched AS (
    SELECT *, regexp_full_match(line_text, '{_RECORD_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_RECORD_PATTERN}$', {_CAPTURE_GROUPS}) AS m
    FROM shipment_csv_lines
), fields AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
               FOR x IN [{", ".join(f"m.{group}" for group in _CAPTURE_GROUPS)}]] AS f
    FROM matched
)
SELECT file_name, line_no, line_text, f,
       CASE WHEN NOT well_formed THEN NULL {_FIRST_BAD_POSITION_CASES} END AS first_bad_position,
       CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
            WHEN NOT well_formed THEN 'shape'
            WHEN first_bad_position IS NOT NULL THEN 'type' ELSE 'loaded' END AS status
FROM fields
"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(f[{position}] AS {dtype}) AS {name}"
    for position, (name, dtype) in enumerate(
        zip(SHIPMENT_SCHEMA.names, _TYPES, strict=True), 1
    )
)

LOADED_SHIPMENTS = (
    f"SELECT {_TYPED_FIELDS} FROM ({CLASSIFIED_LINES}) WHERE status = 'loaded'"
)

REJECTED_LINES = f"""
SELECT file_name, line_no, status AS reason, first_bad_position, line_text
FROM ({CLASSIFIED_LINES}) WHERE status IN ('shape', 'type')
"""

_FIELD_VALUES = union(
    f"""SELECT file_name, {position} AS position,
               if(status IN ('loaded', 'type'), f[{position}], NULL) AS v FROM lines"""
    for position in range(1, 13)
)

INFERRED_FIELD_TYPES = rf"""
WITH lines AS ({CLASSIFIED_LINES})
SELECT file_name, position, count(v) AS filled,
       CASE WHEN filled = 0 THEN 'string'
            WHEN filled = count_if({_is_castable("v", "int")}) THEN 'int'
            WHEN filled = count_if({_is_castable("v", "bigint")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM {_FIELD_VALUES} GROUP BY file_name, position
"""
