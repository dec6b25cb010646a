"""Integration tests for the market page and its exports."""

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.building import at, make_quote, write_data
from tests.comparing import assert_rows_equal, collect_rows
from tests.expected import select
from tickloom.plans.page import build, refresh
from tickloom.plans.page.misses import request_outcomes, symbol_suggestions
from tickloom.plans.page.ranking import HEADINGS
from tickloom.plans.page.requests import request_kpis
from tickloom.sources.datasets import stored_quotes


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        make_quote("big", at(0), 1000, rank=1),
        make_quote("big", at(0, 1), 1234.5, rank=1, changePercent24Hr=1250),
        make_quote("small", at(0), 0.5, rank=3),
        make_quote(
            "small", at(0, 1), 1, rank=2, changePercent24Hr=-0.001, name="Renamed"
        ),
    ]
    return stored_quotes(spark, write_data(tmp_path, stored_quotes=rows))


def test_page_applies_options_without_filtering_rank_table(store, tmp_path):
    options = build.Choices("SMALL", at().date(), at(days=1).date(), amount=3)
    page = build.build_page(store, f"{tmp_path}/page", options)
    assert page.status == build.READY
    assert_rows_equal(
        page.symbols.select("symbol", "position"), [("BIG", 1), ("SMALL", 2)]
    )
    header_df = page.header.select(
        "name", "rank", "price_text", "change_text", "usd_value"
    )
    assert collect_rows(header_df) == [("Small", 3, "1.00000", "-0.00%", 3.0)]
    icons_df = page.header.select("icon_path", "converter_icon_path")
    assert collect_rows(icons_df) == [("128/color/small.png", "svg/color/small.svg")]
    assert collect_rows(page.series) == [(at(0), 0.5, 1.0), (at(0, 1), 1.0, 1.0)]
    assert page.rank_table.columns == ["position", *HEADINGS.values(), "color"]
    assert collect_rows(page.rank_table) == [
        (1, 1, "Big", "1,234.50", "1250.00%", "1.00000", "1.00000", "green"),
        (2, 2, "Renamed", "1.00000", "-0.00%", "1.00000", "1.00000", "red"),
    ]


@pytest.mark.parametrize(
    "choices, status",
    [
        (build.Choices(date_from=date(2025, 3, 20)), build.WAITING_FOR_RANGE),
        (build.Choices(symbol="big"), build.NOTHING_SELECTED),
        (
            build.Choices("BIG", date(2025, 3, 21), date(2025, 3, 20)),
            build.NOTHING_SELECTED,
        ),
    ],
)
def test_page_status_reports_empty_selection(store, tmp_path, choices, status):
    page = build.build_page(store, f"{tmp_path}/page", choices)
    assert (page.status, page.series.count(), page.rank_table.count()) == (status, 0, 2)


def test_failed_refresh_preserves_last_complete_page(
    spark, store, tmp_path, monkeypatch
):
    page_store = build.PageFolder(spark, f"{tmp_path}/page")
    page_store.refresh(store.filter("priceUsd < 1234"))
    monkeypatch.setattr(
        build, "long_series", Mock(side_effect=OSError("planned failure"))
    )
    with pytest.raises(OSError, match="planned failure"):
        page_store.refresh(store)
    assert build.PageFolder(spark, f"{tmp_path}/page").read().rank_table.count() == 1


def test_refresh_interval_defaults_to_five_minutes(monkeypatch):
    monkeypatch.setattr(refresh.time, "sleep", mock_sleep := Mock())
    pages = refresh.iter_refreshed_pages(["first", "second"], Mock())
    next(pages), next(pages)
    mock_sleep.assert_called_once_with(pytest.approx(300, abs=5))


def test_ready_requests_match_requests_with_kpis(spark, awkward_data):
    ready_df = request_outcomes(spark, awkward_data).filter("outcome = 'ready'")
    kpis_df = request_kpis(spark, awkward_data)
    assert_rows_equal(
        ready_df.select("request_id"), collect_rows(kpis_df.select("request_id"))
    )


def test_suggestions_are_chosen_by_edit_distance_then_rank(spark, tmp_path):
    ranks = {"VORL": 1, "VORK": 2, "ÄÖ": 3, "VORM": None}
    expected_suggestions = {
        " vork": ("VORK", 0),
        "VORX": ("VORL", 1),
        "VRM": ("VORM", 1),
        "ÄÖÜ": ("ÄÖ", 1),
        "OVRL": (None, None),
    }
    input_dir = write_data(
        tmp_path,
        stored_quotes=[
            make_quote(symbol, at(), rank=rank) for symbol, rank in ranks.items()
        ],
        page_requests=[
            {"symbol": symbol} for symbol in [*expected_suggestions, *ranks, None] * 2
        ],
    )
    expected_rows = [
        (symbol, 2, *suggestion) for symbol, suggestion in expected_suggestions.items()
    ]
    assert_rows_equal(symbol_suggestions(spark, input_dir), expected_rows)
