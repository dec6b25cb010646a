"""Builders for small test tables. All assets, prices and URLs are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schema import AMOUNT_TYPE, AMOUNT_COLUMNS, STORE_TYPES

START = datetime(2025, 3, 20)
EPOCH = datetime(1970, 1, 1)

_TIMESTAMP_TYPE = pa.timestamp("us")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    AMOUNT_TYPE: pa.decimal128(38, 5),
}
SCHEMAS = {
    "stored_quotes": {
        name: _ARROW_TYPES.get(dtype, _TIMESTAMP_TYPE)
        for name, dtype in STORE_TYPES.items()
    },
    "topic_messages": {
        "message_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "value": pa.binary(),
    },
    "feed_responses": {
        "response_id": pa.int64(),
        "fetched_at": _TIMESTAMP_TYPE,
        "status_code": pa.int32(),
        "body": pa.string(),
    },
    "page_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
        "symbol": pa.string(),
        "date_from": pa.date32(),
        "date_to": pa.date32(),
        "amount": pa.float64(),
    },
}


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, seconds=seconds)


def to_epoch_millis(time: datetime) -> int:
    return (time - EPOCH) // timedelta(milliseconds=1)


def amount(value: object) -> Decimal:
    return Decimal(f"{Decimal(str(value)):.5f}")


def make_quote(
    asset_id: str | None, time: datetime | None, price: object = 1, **columns: object
) -> dict:
    """Build a `stored_quotes` row. `write_data` assigns its `_id` from the row index."""
    row = {
        **dict.fromkeys(AMOUNT_COLUMNS, 1),
        "id": asset_id,
        "rank": 1,
        "symbol": asset_id and asset_id.upper(),
        "name": asset_id and asset_id.title(),
        "priceUsd": price,
        "explorer": "N/D",
        "timestamp": time,
        **dict.fromkeys(["ingestBy", "refinedBy"], "tester"),
        **dict.fromkeys(["ingestAt", "refinedAt"], START),
        **columns,
    }
    return {**row, **{name: amount(row[name]) for name in AMOUNT_COLUMNS}}


def make_snapshot(time: datetime, *elements: dict | None) -> str:
    return json.dumps({"data": elements, "timestamp": to_epoch_millis(time)})


def make_message(
    message_id: int, value: str | bytes | None, received_at: datetime = START
) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    return {"message_id": message_id, "received_at": received_at, "value": payload}


def make_response(response_id: int, body: str | None, status: int | None = 200) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": at(response_id),
        "status_code": status,
        "body": body,
    }


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_ids = [{"_id": f"{index:024x}", **row} for index, row in enumerate(rows)]
    pq.write_table(pa.Table.from_pylist(rows_with_ids, pa.schema(SCHEMAS[table])), path)


def write_data(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
