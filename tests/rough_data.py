"""Generate dirty copies of the sample extracts. All corruption is synthetic and injected for testing.

Sources guarantee only their keys, so other values may be null, blank, padded, duplicated or malformed.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

# Non-nullable columns by table.
NON_NULLABLE_COLUMNS = {
    "telemetry_frames": ("fecha_archivo", "tipo_trama"),
    "bus_activity": ("fecha", "fragmento"),
    "trip_details": (),
    "fare_taps": ("archivo", "sistema"),
    "charge_transactions": ("id", "pulled_on"),
    "charger_errors": ("id",),
    "quality_cases": ("fila", "etapa", "exportado", "familia"),
    "assets": ("assetnum",),
    "work_orders": ("wonum",),
    "employees": ("cod_empl",),
    "market_series": ("pulled_on", "serie"),
    "landed_files": ("file_path", "feed", "fetched_at"),
    "charger_fault_codes": ("code",),
    "purchase_request_lines": ("prlineid",),
    "purchase_order_lines": ("polineid",),
    "fleet_budget": ("hoja",),
}
# Non-nullable columns that are not keys and so may contain edge-case text.
FREE_TEXT_COLUMNS = (
    "tipo_trama",
    "fragmento",
    "archivo",
    "sistema",
    "familia",
    "serie",
)
UNIQUE_KEY_TABLES = (
    *("quality_cases", "assets", "work_orders", "employees", "landed_files"),
    *("charger_fault_codes", "purchase_request_lines", "purchase_order_lines"),
)
# Tables where rows that match on the non-nullable columns are exact duplicates.
DUPLICATE_ONLY_TABLES = ("charge_transactions", "charger_errors")
EDGE_CASE_TEXTS = ("", " ", " {} ", "{}\n", 'a;"b",\r\nc', "ñ/É\\%20+*", "_{}", "{}9")


def _corrupt_value(
    value, rng: random.Random, nullable: bool = True, odd_texts=EDGE_CASE_TEXTS
):
    draw = rng.random()
    if value is None or (nullable and draw < 0.02):
        return None
    if isinstance(value, dict):
        return {
            key: _corrupt_value(item, rng, odd_texts=odd_texts)
            for key, item in value.items()
        }
    if isinstance(value, list):
        items = [_corrupt_value(item, rng, odd_texts=odd_texts) for item in value]
        return [] if draw > 0.98 else items + items[:1] * (draw > 0.9)
    if draw < 0.98:
        return value
    if isinstance(value, str):
        return rng.choice(odd_texts).format(value)
    if isinstance(value, datetime):
        return value + timedelta(microseconds=rng.choice((1, 500_000, 999_999)))
    return (
        rng.choice((0 * value, 0 - value)) if isinstance(value, int | float) else value
    )


def _corrupt_body(row: dict, rng: random.Random) -> str | None:
    body = row["body"]
    if not body or row["feed"] in ("listing", "substation"):
        return body
    if rng.random() < 0.04:
        return body[: rng.randrange(len(body) - 1)]
    try:
        return json.dumps(
            _corrupt_value(
                json.loads(body), rng, nullable=False, odd_texts=("", "n/d", 'ñ "x"\n')
            )
        )
    except ValueError:
        return body


def write_dirty_copy(
    source: Path,
    target: Path,
    non_nullable_columns: tuple[str, ...],
    has_unique_key: bool,
    seed: int = 1,
) -> None:
    """Write a shuffled copy of a table, corrupting a few percent of values and adding duplicates unless keys are unique."""
    rng = random.Random(f"{source.stem} {seed}")
    table = parquet.read_table(source)
    rows = table.to_pylist()
    for row in rows:
        for column, value in row.items():
            if column == "body":
                row[column] = _corrupt_body(row, rng)
            elif column not in non_nullable_columns or (
                column in FREE_TEXT_COLUMNS and rng.random() < 0.1
            ):
                row[column] = _corrupt_value(
                    value, rng, nullable=column not in non_nullable_columns
                )
    if source.stem in DUPLICATE_ONLY_TABLES:
        first_row_by_key = {}
        rows = [
            first_row_by_key.setdefault(
                tuple(row[column] for column in non_nullable_columns), row
            )
            for row in rows
        ]
    if not has_unique_key:
        rows += rng.choices(rows, k=len(rows) // 20)
    rng.shuffle(rows)
    parquet.write_table(pa.Table.from_pylist(rows, table.schema), target)


def write_dirty_extracts(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Write a dirty copy of every extract and return the target directory."""
    for table_name, non_nullable_columns in NON_NULLABLE_COLUMNS.items():
        file_name = f"{table_name}.parquet"
        write_dirty_copy(
            Path(source_dir, file_name),
            target_dir / file_name,
            non_nullable_columns,
            table_name in UNIQUE_KEY_TABLES,
            seed,
        )
    return str(target_dir)
