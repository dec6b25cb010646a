"""Brute-force Python reference implementations for results that SQL cannot express."""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal

from tests.building import read_rows
from tests.comparing import collect_rows, run_sql
from tickloom.statements import with_shared_views

INVALID_JSON = object()


def select(data_dir: str, sql: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, with_shared_views(sql)))


def parse_strict_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def iter_response_lines(data_dir: str) -> Iterator[tuple[int, int, object]]:
    """Yield (response id, line number, parsed JSON) per non-empty line of successful responses."""
    for row in read_rows(data_dir, "feed_responses"):
        if row["body"] and row["status_code"] is not None and row["status_code"] < 400:
            for line_number, line in enumerate(re.split("\r\n|\r|\n", row["body"]), 1):
                if line:
                    yield row["response_id"], line_number, parse_strict_json(line)


def read_price_histories(data_dir: str) -> dict[str, list[tuple]]:
    histories = defaultdict(list)
    for asset_id, *point in sorted(
        select(data_dir, "SELECT id, timestamp, priceUsd FROM quotes")
    ):
        histories[asset_id].append(tuple(point))
    return histories


def alerts(data_dir: str) -> list[tuple]:
    return [alert for _, alert in _compute_alerts(data_dir)]


def expected_alert_message_ids(data_dir: str) -> list[int]:
    return [message_id for message_id, _ in _compute_alerts(data_dir)]


def _compute_alerts(data_dir: str) -> list[tuple[int, tuple]]:
    rows = select(
        data_dir,
        """SELECT message_id, element_no, id, timestamp, priceUsd FROM deliveries
           WHERE id IS NOT NULL AND timestamp IS NOT NULL AND priceUsd > 0""",
    )
    latest_times = {}
    anchor_prices = {}
    triggered_alerts = []
    for message_id, _, asset_id, time, price in sorted(rows):
        if asset_id in latest_times and time <= latest_times[asset_id]:
            continue
        latest_times[asset_id] = time
        anchor_price = anchor_prices.setdefault(asset_id, price)
        if 20 * abs(price - anchor_price) >= anchor_price:
            triggered_alerts.append((message_id, (asset_id, time, anchor_price, price)))
            anchor_prices[asset_id] = price
    return triggered_alerts


def groups(ids: Iterable[str], edges: Iterable[tuple[str, str]]) -> list[tuple]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]
