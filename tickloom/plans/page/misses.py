"""Classify page requests that return no data and suggest corrections for unknown symbols."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    isnull,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tickloom.operators.picking import keep_first
from tickloom.operators.salting import salted_lookup_join
from tickloom.plans.page.catalog import best_ranks
from tickloom.sources.datasets import page_requests, stored_quotes
from tickloom.sources.tables import day_column
from tickloom.sources.workspace import checkpoint_rows


def classify_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Assign an `outcome` to each request.

    Only distinct days are collected per symbol, so array size is bounded by the store's date span.
    """
    symbol_days = store.select("symbol", day_column(store).alias("day")).distinct()
    days_by_symbol = symbol_days.groupBy("symbol").agg(
        collect_list("day").alias("days")
    )
    date_from = col("date_from")
    date_to = col("date_to")
    outcome = (
        when(date_from.isNull() | date_to.isNull(), "incomplete_range")
        .when(date_from > date_to, "reversed_range")
        .when(isnull("days"), "unknown_symbol")
        .when(exists("days", lambda day: day.between(date_from, date_to)), "ready")
        .otherwise("no_rows_in_range")
    )
    joined = salted_lookup_join(
        requests, days_by_symbol, ["symbol"], spread_by="request_id"
    )
    return joined.select("request_id", "symbol", outcome.alias("outcome"))


def _normalize_symbol(symbol_col: str) -> Column:
    return upper(regexp_replace(symbol_col, r"\s", ""))


def _with_edit_patterns(symbols: DataFrame, symbol_col: str) -> DataFrame:
    """Explode each symbol into one row per wildcard `pattern`.

    A pattern is the normalized symbol with a space inserted or substituted for one character. Two
    symbols share a pattern if and only if their edit distance is at most one. Patterns are hashed
    so that copies of a long string do not inflate the shuffle.
    """
    text = col("plain")

    def hash_pattern(index: Column) -> Column:
        prefix_len = shiftright(index, 1)
        suffix_start = shiftright(index + 3, 1)
        return sha2(
            concat_ws(" ", left(text, prefix_len), substr(text, suffix_start)), 256
        )

    patterns = explode(transform(sequence(lit(0), 2 * length(text)), hash_pattern))
    return (
        symbols.withColumn("plain", _normalize_symbol(symbol_col))
        .withColumn("pattern", patterns)
        .drop("plain")
    )


def suggest_symbols(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Suggest the closest stored symbol within one edit, if any, for each unknown requested symbol.

    Only the top-ranked candidate for a pattern can be selected through that pattern, so candidates
    are deduplicated by pattern before the join. Symbols further apart are never compared.
    """
    stored = checkpoint_rows(best_ranks(store))
    request_counts = requests.groupBy("symbol").agg(count("*").alias("requests"))
    # An anti join would be pushed below the count, sending all rows for a hot symbol to one task.
    known = stored.select("symbol", lit(True).alias("known"))
    unknown = request_counts.join(known, "symbol", "left").filter(
        "symbol IS NOT NULL AND known IS NULL"
    )

    sort_key = struct(isnull("best_rank"), "best_rank", "symbol").alias("preference")
    candidates = _with_edit_patterns(
        stored.select(col("symbol").alias("meant"), sort_key), "meant"
    )
    top_candidates = keep_first(candidates, ["pattern"], ["preference"])
    matches = salted_lookup_join(
        _with_edit_patterns(unknown, "symbol"), top_candidates, ["pattern"], "symbol"
    )
    edit_distance = (_normalize_symbol("symbol") != _normalize_symbol("meant")).cast(
        "int"
    )
    scored = matches.withColumns({"unmatched": isnull("meant"), "edits": edit_distance})
    best_matches = keep_first(scored, ["symbol"], ["unmatched", "edits", "preference"])
    return best_matches.select(
        "symbol", "requests", col("meant").alias("suggestion"), "edits"
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page request matched any rows, and the reason if it did not.

    The outcome is the first that applies of `incomplete_range`, `reversed_range`, `unknown_symbol`
    and `no_rows_in_range`, or else `ready`. `request_kpis` returns exactly the `ready` requests.
    """
    return classify_requests(
        page_requests(spark, data_dir), stored_quotes(spark, data_dir)
    )


def symbol_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested symbols missing from the store, each with a suggested correction.

    Matching ignores case and whitespace and allows one insertion, deletion or substitution.
    Candidates are ordered by `edits`, then rank. Frequently requested symbols without a suggestion
    are worth adding to the feed.
    """
    return suggest_symbols(
        page_requests(spark, data_dir), stored_quotes(spark, data_dir)
    )
