"""Refresh the market page at a fixed location as new quotes are ingested."""

import time
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.defaults import FIRST_REFRESH_AT, POLL_SECONDS, SECOND_REFRESH_AT
from tickloom.functions.times import timestamp_literal
from tickloom.plans.page.build import Choices, Page, PageFolder
from tickloom.plans.page.ranking import HEADINGS
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import resolve_work_folder


def iter_refreshed_pages(
    store_versions: Iterable[DataFrame],
    page_store: PageFolder,
    choices: Choices = Choices(),
    interval_seconds: float = POLL_SECONDS,
) -> Iterator[Page]:
    """Refresh and yield the page for each version of the store, one per interval.

    `store_versions` is consumed lazily, so it can be an infinite generator that rereads the store.
    """
    next_refresh_at = time.monotonic()
    for store in store_versions:
        yield page_store.refresh(store, choices)
        next_refresh_at = max(next_refresh_at + interval_seconds, time.monotonic())
        time.sleep(max(0, next_refresh_at - time.monotonic()))


def build_page_outline(page: Page) -> DataFrame:
    """Flatten a one-day page into rows of `part`, `position`, `label`, `timestamp` and `value`."""

    def part_columns(
        name: str,
        position: Column,
        label: Column,
        value_col: str,
        has_timestamp: bool = False,
    ) -> list:
        return [
            lit(name).alias("part"),
            position.cast("bigint").alias("position"),
            label.alias("label"),
            (
                col("timestamp") if has_timestamp else lit(None).cast("timestamp_ntz")
            ).alias("timestamp"),
            col(value_col).cast("double").alias("value"),
        ]

    # An unpartitioned window is safe here: one symbol has at most 86,400 points per day.
    row_number = F.row_number().over(Window.orderBy("timestamp"))
    symbol = page.header.select("symbol").scalar()
    position = col("position")
    parts = [
        page.symbols.select(
            part_columns("symbols", position, col("symbol"), "best_rank")
        ),
        page.ranking.select(
            part_columns("ranking", position, col(HEADINGS["name"]), "priceUsd")
        ),
        page.series.select(
            part_columns("price", row_number, symbol, "priceUsd", has_timestamp=True)
        ),
        page.series.select(
            part_columns(
                "market_cap", row_number, symbol, "marketCapUsd", has_timestamp=True
            )
        ),
        page.header.select(
            part_columns("header", lit(1), col("name"), "current_price")
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def page_refresh(
    spark: SparkSession,
    data_dir: str,
    first_at: datetime = FIRST_REFRESH_AT,
    second_at: datetime = SECOND_REFRESH_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay three page refreshes at one location and return the page contents after each.

    The first two use runs with `ingestAt` before `first_at` and `second_at` respectively; the third
    uses all runs. Since this is a replay, there is no wait between refreshes. Each one recomputes
    the default symbol and day, and its `build_page_outline` rows are tagged with `refresh_no`.
    """
    store = stored_quotes(spark, data_dir)
    past_versions = [
        store.filter(col("ingestAt") < timestamp_literal(cutoff))
        for cutoff in (first_at, second_at)
    ]
    page_store = PageFolder(spark, resolve_work_folder(spark, "page_refresh", work_dir))
    pages = iter_refreshed_pages(
        [*past_versions, store], page_store, interval_seconds=0
    )
    outlines = [
        build_page_outline(page).select(lit(refresh_no).alias("refresh_no"), "*")
        for refresh_no, page in enumerate(pages, 1)
    ]
    return reduce(DataFrame.unionByName, outlines)
