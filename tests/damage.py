"""Build a deliberately corrupted copy of a dataset. All injected values are synthetic.

Keys stay non-null, and rows sharing a key remain exact duplicates. Any other value may become
null, a boundary value, an unusual string or, inside JSON, a value of another type.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from studydock import schemas
from tests.build import write_dataset

_JSON_VALUES = [
    None,
    "",
    " ",
    "2020",
    "true",
    0,
    -7,
    2**40,
    1.5,
    True,
    {},
    [],
    [None, {}],
    ["x"],
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "UNKNOWN",
    "completed",
    "\N{PILL}",
    "\N{FULLWIDTH TILDE}",
    "a\nb",
    '"\\',
    "null",
]
_BOUNDARY_VALUES = {
    "int": [0, -1, 2**31 - 1],
    "date": [date(1, 1, 1), date(1582, 10, 10), date(1990, 1, 1), date(9999, 12, 31)],
    "decimal(9,6)": [Decimal(value) for value in (0, 90, -90, 180, -180, 999)],
}
_FILE_KEY_TEMPLATES = [
    "{name}",
    "top/{name}",
    "/{name}",
    "a b/../{name}",
    "x//{name}",
    "{key}.NDJSON",
]
_NON_NULL_COLUMNS = {
    "phase",
    "condition_name",
    "outcome_type",
    "sponsor_type",
    "branch",
    "line",
}
_KEY_COLUMNS = {
    "nct_id",
    "s3_key",
    "line_no",
    "run_id",
    "page_num",
    "attempt",
    "request_id",
}


def write_corrupted_dataset(source_dir: str, output_dir: Path, seed: int) -> str:
    """Write a corrupted copy of the dataset in `source_dir` to `output_dir`."""
    tables = {}
    for table in schemas.EXPORTED_TABLES:
        rows = pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
        tables[table.name] = [_corrupt_row(table, row, seed) for row in rows]
        if table in schemas.EXPORTED_CHILD_TABLES:
            tables[table.name] += tables[table.name][::7]
    del tables[schemas.STUDIES.name][5::11]
    return write_dataset(output_dir, **tables)


def _corrupt_row(table: schemas.Table, row: dict, seed: int) -> dict:
    rng = random.Random(f"{seed} {row}")
    for name, sql_type in table.columns.items():
        is_required = name in _NON_NULL_COLUMNS or (table, name) == (
            schemas.SPONSORS,
            "name",
        )
        if name == "s3_key":
            row[name] = _mutate_file_key(
                row[name], random.Random(f"{seed} {row[name]}")
            )
        elif name in ("line_no", "request_id"):
            row[name] = 37 * row[name] - 200
        elif sql_type == "timestamp" and row[name]:
            row[name] -= timedelta(hours=rng.choice([0, 0, 0, 1, 600_000]))
        elif name in ("line", "body") and rng.random() < 0.98:
            row[name] = _corrupt_json(row[name], rng)
        elif name not in _KEY_COLUMNS and rng.random() < (
            0.02 if name == "http_status" else 0.1
        ):
            edge_cases = _BOUNDARY_VALUES.get(sql_type, [])
            if sql_type == "string":
                edge_cases = [*_EDGE_CASE_STRINGS, f"\N{NO-BREAK SPACE}{row[name]}\t"]
            row[name] = rng.choice(edge_cases if is_required else [*edge_cases, None])
    return row


def _mutate_file_key(key: str, rng: random.Random) -> str:
    if rng.random() < 0.8:
        return key
    return rng.choice(_FILE_KEY_TEMPLATES).format(key=key, name=key.replace("/", "_"))


def _corrupt_json(text: str | None, rng: random.Random) -> str | None:
    def corrupt(value):
        if rng.random() < 0.03:
            return rng.choice(_JSON_VALUES)
        if isinstance(value, dict):
            return {key: corrupt(child) for key, child in value.items()}
        return [corrupt(child) for child in value] if isinstance(value, list) else value

    try:
        return json.dumps(corrupt(json.loads(text)))
    except (TypeError, ValueError):
        return text
