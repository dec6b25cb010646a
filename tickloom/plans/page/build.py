"""Build the full market page and write it as tables for a front end."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from tickloom.defaults import PAGE_SIZE
from tickloom.functions.display import CONVERTER_ICON, icon_path
from tickloom.functions.times import timestamp_literal
from tickloom.plans.page.catalog import number_symbols
from tickloom.plans.page.charts import long_series
from tickloom.plans.page.header import compute_header_metrics, format_header, usd_value
from tickloom.plans.page.ranking import to_display_table, format_top_ranked
from tickloom.plans.page.selection import select_days, select_symbol
from tickloom.schema import AUDIT_TYPES
from tickloom.sources.commits import CommitLog
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.folders import Folder
from tickloom.sources.workspace import (
    cached,
    checkpoint_rows,
    run_concurrently,
    resolve_work_folder,
)

READY = "ready"
WAITING_FOR_RANGE = "waiting for both ends of the date range"
NOTHING_SELECTED = "no stored rows match the choices"

_PAGE_PARTITION = "page=current"
_TABLES = ("symbols", "header", "series", "rank_table")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Choices:
    """User-selected page options. Defaults to the latest day and the top-ranked symbol."""

    symbol: str | None = None
    date_from: date | None = None
    date_to: date | None = None
    amount: float = 0.0

    @property
    def half_chosen(self) -> bool:
        return (self.date_from is None) != (self.date_to is None)


@dataclass(frozen=True)
class Page:
    """The page's output tables. `header` and `series` are empty unless the status is `READY`."""

    status: str
    symbols: DataFrame
    header: DataFrame
    series: DataFrame
    ranking: DataFrame

    @property
    def rank_table(self) -> DataFrame:
        """Return `ranking` for display, without the exact price column used for sorting."""
        return self.ranking.drop("priceUsd")


def _compute_overview(
    store: DataFrame,
) -> tuple[DataFrame, str | None, datetime | None]:
    """Compute each symbol's best rank, the top symbol and the latest timestamp in one scan."""
    aggregates = F.min("rank").alias("best_rank"), F.max("timestamp").alias("newest")
    symbols = checkpoint_rows(store.groupBy("symbol").agg(*aggregates))
    sort_key = struct(isnull("symbol"), isnull("best_rank"), "best_rank", "symbol")
    top_symbol, latest_ts = symbols.agg(
        F.min(sort_key)["symbol"], F.max("newest")
    ).first()
    return symbols.filter("symbol IS NOT NULL").drop("newest"), top_symbol, latest_ts


def _select_snapshot(store: DataFrame, time: datetime | None) -> DataFrame:
    if time is None:
        return store.limit(0)
    same_day = select_days(store, time.date(), time.date())
    return same_day.filter(col("timestamp") == timestamp_literal(time))


def _select_page_rows(
    store: DataFrame,
    choices: Choices,
    top_symbol: str | None,
    latest_ts: datetime | None,
) -> DataFrame:
    symbol = top_symbol if choices.symbol is None else choices.symbol
    date_range = choices.date_from, choices.date_to
    if date_range == (None, None) and latest_ts:
        date_range = latest_ts.date(), latest_ts.date()
    if None in (symbol, *date_range):
        return store.limit(0)
    return select_symbol(store, symbol, *date_range).drop(
        "explorer", "vwap24Hr", *AUDIT_TYPES
    )


def _build_header(selection: DataFrame, amount: float) -> DataFrame:
    return format_header(
        compute_header_metrics(selection),
        icon_path(col("symbol")).alias("icon_path"),
        icon_path(col("symbol"), CONVERTER_ICON).alias("converter_icon_path"),
        col("priceUsd").alias("current_price"),
        col("change_fraction"),
        lit(float(amount)).alias("amount"),
        usd_value(amount),
    )


def _build_series(selection: DataFrame) -> DataFrame:
    return long_series(selection).drop("symbol", "stored_rows").orderBy("timestamp")


class PageFolder:
    """Stores the page at a fixed location for a front end to read.

    Each refresh writes `symbols`, `header`, `series` and `rank_table` in one atomic commit. Readers
    load the latest commit, so they never see tables from different refreshes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = CommitLog(Folder(spark, path))
        self._schemas: dict[str, StructType] = {}

    def refresh(self, store: DataFrame, choices: Choices = Choices()) -> Page:
        """Rebuild and commit the page, then read it back.

        The symbol list and rank table are built from the unfiltered store. Options that match no
        rows are reported in the status rather than raising an error.
        """
        ranks, top_symbol, latest_ts = _compute_overview(store)
        commit_label = f"refresh-{self._commits.next_number()}"

        def write_table(name: str, builder: Callable[[], DataFrame]) -> None:
            df = builder()
            df.write.parquet(f"{attempt.path}/{_PAGE_PARTITION}/{name}")
            self._schemas[name] = df.schema

        with (
            cached(
                _select_page_rows(store, choices, top_symbol, latest_ts)
            ) as selection,
            self._commits.adding(commit_label) as attempt,
        ):
            builders = (
                lambda: number_symbols(ranks),
                lambda: _build_header(selection, choices.amount),
                lambda: _build_series(selection),
                lambda: to_display_table(
                    format_top_ranked(
                        _select_snapshot(store, latest_ts), PAGE_SIZE, "priceUsd"
                    )
                ),
            )
            run_concurrently(
                self._spark,
                *(partial(write_table, *table) for table in zip(_TABLES, builders)),
            )
        self._commits.retire_own([_PAGE_PARTITION], commit_label)
        return self.read(choices)

    def read(self, choices: Choices = Choices()) -> Page:
        """Read the latest page. `choices`, the options it was built with, only affect the status."""
        if (latest_commit := self._commits.newest()) is None:
            raise FileNotFoundError(
                f"no page has been written to {self._commits.folder.path}"
            )
        page_dir = f"{self._commits.folder.path}/{latest_commit}/{_PAGE_PARTITION}"
        symbols, header, series, ranking = (
            self._spark.read.load(
                f"{page_dir}/{name}", "parquet", self._schemas.get(name)
            )
            for name in _TABLES
        )
        status = READY
        if header.isEmpty():
            status = WAITING_FOR_RANGE if choices.half_chosen else NOTHING_SELECTED
            _log.warning("market page: %s", status)
        return Page(status, symbols, header, series, ranking)


def build_page(store: DataFrame, output_dir: str, choices: Choices = Choices()) -> Page:
    """Run a single refresh of the `PageFolder` at `output_dir`."""
    return PageFolder(store.sparkSession, output_dir).refresh(store, choices)


def market_page(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    amount: float = 0.0,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the full market page and return its chart series with header fields on every row.

    By default, the page shows the top-ranked symbol on the store's latest day. The work folder is a
    `PageFolder` that later runs refresh. The result is empty if the options match no rows.
    """
    output_dir = resolve_work_folder(spark, "market_page", work_dir)
    choices = Choices(symbol, date_from, date_to, amount)
    page = build_page(stored_quotes(spark, data_dir), output_dir, choices)
    header_struct = struct("symbol", "name", "rank", "current_price", "change_fraction")
    with_header = page.series.withColumn(
        "header", page.header.select(header_struct).scalar()
    )
    return with_header.select("timestamp", "header.*", "priceUsd", "marketCapUsd")
