"""Synthetic edge-case dataset with ties, boundary values, nulls, duplicates and malformed text."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import (
    at,
    make_message,
    to_epoch_millis,
    make_quote,
    make_response,
    make_snapshot,
    write_data,
)

# The last two sort differently by code point than by UTF-16 code unit.
ASSET_IDS = [
    "vorlith",
    *(f"coin-{number}" for number in range(12)),
    "Coin-1",
    "",
    "～",
    "\U0001f4b0",
]
SYMBOLS = [
    "VORL",
    "QUEM",
    "TESD",
    "vorl",
    " VORL",
    "",
    "a.b`c",
    "timestamp",
    "ÄÖ",
    "  ",
    None,
]
# Seconds since midnight, at and around the thresholds that the jobs use.
SECOND_OFFSETS = [
    0,
    1,
    299,
    300,
    301,
    600,
    601,
    1201,
    3600,
    7200,
    7201,
    9000,
    85799,
    86100,
    86399,
]
PRICES = [0, -2, 0.00001, 0.00002, 1, 1, 1.05, 1.5, 1.50001, 2, 3, 1234.565]
RAW_NUMERIC_VALUES = [
    "1",
    "1.05",
    " 2 ",
    "+3",
    "1e1",
    "0",
    "-0.0",
    "4e-6",
    "N/A",
    "",
    None,
    1.5,
    7,
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "17",
    "not json",
    '{"data":[{"id":"cut"}],"timesta',
    '{"data":[{"id":"tail"}],"timestamp":1} tail',
    '{"data":[{"id":"one"}],"timestamp":1},{"data":[]}',
    "{'data':[{'id':'single'}],'timestamp':1}",
    '[{"data":[{"id":"wrapped"}],"timestamp":1}]',
    '{"data":{"id":"object"},"timestamp":1}',
    '{"data":[{"id":"mixed"},5],"timestamp":1}',
    '{"data":"[{}]","timestamp":1}',
    '{"data":[],"timestamp":1}',
    '{"data":null,"timestamp":1}',
    '{"Data":[{"id":"cased"}],"timestamp":1}',
    '{"data":[null,{}],"timestamp":"1"}',
    '{"data":[{"id":"fraction","tags":[1,{"deep":true}]}],"timestamp":1.5}',
]


def _random_timestamp(rng: random.Random, days: range) -> datetime:
    return at(rng.choice(SECOND_OFFSETS), rng.choice(days))


def _noisy_quote(rng: random.Random) -> dict:
    return make_quote(
        rng.choice([*ASSET_IDS[:7], "vorlith", "vorlith", None]),
        _random_timestamp(rng, range(-12, 9)) if rng.random() < 0.97 else None,
        rng.choice(PRICES),
        symbol=rng.choice(SYMBOLS),
        name=rng.choice(["Vorlith", "Vorlith", 'Tab\t"quote"', " ", None]),
        rank=rng.choice([None, 0, 1, 1, 2, 10, 11, 100, 101]),
        supply=rng.choice([0, 100, 101, "1234567890123456.25"]),
        maxSupply=rng.choice([0, 100, 1000.125]),
        marketCapUsd=rng.choice([0, 100, 100, 150, 9000]),
        volumeUsd24Hr=rng.choice([-1, 0, 1, 2.675]),
        changePercent24Hr=rng.choice([-5, -0.001, 0, 0.125, 5, 1250]),
        vwap24Hr=rng.choice([0, 1, 2]),
        ingestAt=at(days=rng.choice([-5, 0, 3])),
    )


def _patterned_quotes(rng: random.Random) -> list[dict]:
    """Generate correlated, pegged, rising, volatile and level-shifted prices with missing days."""
    rows, base_price = [], 1000
    for day in range(-12, 9):
        base_price += rng.randint(-90, 90)
        prices = [
            base_price,
            2 * base_price,
            1,
            2 ** (day + 12),
            100 + day,
            base_price + rng.randint(0, 40),
        ]
        prices += [rng.randint(1, 500) for _ in ASSET_IDS[13:]]
        for index, (asset_id, price) in enumerate(zip(ASSET_IDS[7:], prices)):
            if rng.random() < 0.93:
                chain = index + day % 2 if index < 4 else asset_id
                columns = {
                    "marketCapUsd": rng.choice([100, price, 10**9]),
                    "rank": rng.choice([50, 50, 150]),
                    "explorer": f"https://chain.example/{chain}",
                }
                rows += [
                    make_quote(asset_id, at(s, day), price, **columns)
                    for s in rng.sample(SECOND_OFFSETS, 4)
                ]
    return rows


def _depeg_quotes() -> list[dict]:
    """Generate quotes pegged at $1 with two depegs: one spanning midnight and one ongoing."""
    timestamps = [at(second, day) for day in range(3) for second in SECOND_OFFSETS]
    depeg_prices = {14: 0.97, 15: 1.02, len(timestamps) - 1: 0.5}
    return [
        make_quote("shaky", time, depeg_prices.get(index, 1))
        for index, time in enumerate(timestamps)
    ]


def _migration_quotes() -> list[dict]:
    """Generate same-name ids: two migrations, an overlap, a supply mismatch and too long a gap."""
    spans = [
        (-12, -11, 100),
        (-10, -9, 105),
        (-2, -1, 100),
        (-1, -1, 100),
        (0, 0, 94),
        (8, 8, 94),
    ]
    return [
        make_quote(
            f"moved-{index}",
            at(days=day),
            2 + index,
            symbol="MOVE",
            name="Move",
            supply=supply,
        )
        for index, (*days, supply) in enumerate(spans)
        for day in days
    ]


def _stored_quotes(rng: random.Random) -> list[dict]:
    rows = [_noisy_quote(rng) for _ in range(1600)] + _patterned_quotes(rng)
    rows = [row for row in rows if not row["timestamp"] or row["timestamp"].day != 13]
    duplicates = [
        make_quote("vorlith", at(300, 2), rng.choice([1, 1, 2]), symbol="VORL")
        for _ in range(1200)
    ]
    latest_snapshot = [
        make_quote(f"late-{n}", at(86399, 8), n, rank=rng.choice([None, n // 2]))
        for n in range(130)
    ]
    rows += duplicates + latest_snapshot
    rng.shuffle(rows)
    return rows + _depeg_quotes() + _migration_quotes()


def _random_payload(rng: random.Random, time: datetime) -> str:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_PAYLOADS)
    elements = [
        {
            "id": rng.choice([*ASSET_IDS[:3], *ASSET_IDS[-3:], None]),
            "rank": rng.choice(["1", "2.9", " 3 ", 4, "unranked", "99999999999", None]),
            "symbol": rng.choice(SYMBOLS),
            "name": rng.choice(["Vorlith", 'says "price": 1.50, \\', None]),
            rng.choice(["priceUsd"] * 9 + ["priceUSD"]): rng.choice(RAW_NUMERIC_VALUES),
            "supply": rng.choice(["1.000005", "-1.234565", "9" * 34]),
        }
        for _ in range(rng.randint(1, 4))
    ]
    return make_snapshot(time + timedelta(milliseconds=rng.choice([0, 999])), *elements)


def _topic_messages(rng: random.Random, stored_quotes: list[dict]) -> list[dict]:
    deliveries = []
    for _ in range(300):
        time = _random_timestamp(rng, range(10, 14))
        payload = _random_payload(rng, time)
        lag = rng.choice([-1, 1, 3600, 3600.001])
        deliveries.append((payload, time + timedelta(seconds=lag)))
    for row in rng.sample([row for row in stored_quotes if row["timestamp"]], 40):
        replay = {"data": [row], "timestamp": to_epoch_millis(row["timestamp"])}
        deliveries.append((json.dumps(replay, default=str), at(days=10)))
    deliveries += rng.sample(deliveries, 40)
    deliveries += [(None, at()), (b'{"data":[{"id":"\xff"}],"timestamp":1}', at())]
    deliveries.sort(
        key=lambda delivery: delivery[1] + timedelta(0, rng.randint(0, 900))
    )
    return [
        make_message(7 * index - 50, *delivery)
        for index, delivery in enumerate(deliveries)
    ]


def _feed_responses(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(150):
        lines = [
            _random_payload(rng, at(rng.choice(SECOND_OFFSETS[:4])))
            for _ in range(rng.randint(0, 3))
        ]
        body = "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n\n", " \n"]) for line in lines
        )
        status = rng.choice([200, 200, 200, 399, 400, 429, 503, None])
        row = make_response(3 * index, body or rng.choice(["", None]), status)
        rows.append(
            {**row, "fetched_at": at(rng.choice(SECOND_OFFSETS) + rng.choice([0, 0.5]))}
        )
    return rows


def _page_requests(rng: random.Random) -> list[dict]:
    dates = [
        None,
        *(at(days=day).date() for day in [-4000, -12, -7, -7, 0, 2, 2, 8, 4000]),
    ]
    offsets = [timedelta(seconds=offset) for offset in (0, 0, 0.5, -0.5)]
    return [
        {
            "request_id": 5 * index,
            "requested_at": _random_timestamp(rng, range(-13, 11))
            + rng.choice(offsets),
            "symbol": rng.choice([*SYMBOLS, "VORL", "VORL", "COIN-9", "UNKNOWN"]),
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
            "amount": rng.choice([None, 0.0, 2.5, -1.0]),
        }
        for index in range(600)
    ]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    stored_quotes = _stored_quotes(rng)
    return write_data(
        data_dir,
        stored_quotes=stored_quotes,
        topic_messages=_topic_messages(rng, stored_quotes),
        feed_responses=_feed_responses(rng),
        page_requests=_page_requests(rng),
    )
