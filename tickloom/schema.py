"""Column groups and declared schemas of the feed's tables.

All timestamps are UTC and stored as `timestamp_ntz`, so no result depends on the session time zone.
"""

AMOUNT_TYPE = "decimal(38,5)"
EXPLORER_PLACEHOLDER = "N/D"

# The fields of a snapshot element, in feed order, mapped to their storage types.
ELEMENT_TYPES = {
    "id": "string",
    "rank": "int",
    "symbol": "string",
    "name": "string",
    "supply": AMOUNT_TYPE,
    "maxSupply": AMOUNT_TYPE,
    "marketCapUsd": AMOUNT_TYPE,
    "volumeUsd24Hr": AMOUNT_TYPE,
    "priceUsd": AMOUNT_TYPE,
    "changePercent24Hr": AMOUNT_TYPE,
    "vwap24Hr": AMOUNT_TYPE,
    "explorer": "string",
}
AUDIT_TYPES = {
    "ingestBy": "string",
    "ingestAt": "timestamp_ntz",
    "refinedBy": "string",
    "refinedAt": "timestamp_ntz",
}
STORE_TYPES = {
    "_id": "string",
    **ELEMENT_TYPES,
    "timestamp": "timestamp_ntz",
    **AUDIT_TYPES,
}

ELEMENT_COLUMNS = tuple(ELEMENT_TYPES)
AMOUNT_COLUMNS = tuple(
    name for name, dtype in ELEMENT_TYPES.items() if dtype == AMOUNT_TYPE
)
QUOTE_KEY = ("id", "timestamp")
QUOTE_COLUMNS = (*ELEMENT_COLUMNS, "timestamp")
QUOTE_VALUE_COLUMNS = tuple(name for name in QUOTE_COLUMNS if name not in QUOTE_KEY)
REFINED_COLUMNS = (*QUOTE_COLUMNS, *AUDIT_TYPES)
STORE_COLUMNS = tuple(STORE_TYPES)


def build_schema_ddl(*columns: str) -> str:
    """Return the DDL schema string for the given store columns."""
    return ", ".join(f"{name} {STORE_TYPES[name]}" for name in columns)


QUOTE_SCHEMA = build_schema_ddl(*QUOTE_COLUMNS)
STORE_SCHEMA = build_schema_ddl(*STORE_COLUMNS)
RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, status_code int, body string"
)
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, symbol string, "
    "date_from date, date_to date, amount double"
)
# part_no is optional. It orders messages that share a message_id, like the lines of one response.
MESSAGE_SCHEMA = (
    "message_id bigint, part_no int, received_at timestamp_ntz, value binary"
)
