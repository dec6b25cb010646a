"""Incremental loads: find the rows of a growing source that a table has not loaded yet.

Each load's label records the source's row count and its high-water mark (the maximum position). The
next load starts after that mark, so a rerun loads exactly the new rows.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tickloom.sources.commits import CommitLog


class IncrementalLoad(NamedTuple):
    """New rows and the label to commit them under."""

    rows: DataFrame
    label: str


def get_last_load_state(commits: CommitLog, source: str) -> tuple[int, str | None]:
    """Return the row count and high-water mark recorded by a source's last load."""
    for label in reversed(commits.by_label()):
        if match := re.fullmatch(rf"{source}-(\d+)-to-(\w*)", label):
            return int(match[1]), bytes.fromhex(match[2]).decode()
    return 0, None


def is_after_last_load(position: Column, commits: CommitLog, source: str) -> Column:
    """Return a predicate for numeric or string positions above the last load's high-water mark."""
    high_water_mark = get_last_load_state(commits, source)[1]
    return lit(True) if high_water_mark is None else position > high_water_mark


def get_incremental_load(
    df: DataFrame, position_col: str, commits: CommitLog, source: str
) -> IncrementalLoad | None:
    """Return the rows whose `position_col` is above the high-water mark, or None if there are none.

    Previously loaded rows may expire. If there are more rows at or below the mark than before, the
    source was not append-only, so a `ValueError` is raised rather than silently skipping them.
    """
    previous_count, high_water_mark = get_last_load_state(commits, source)
    position = col(position_col)
    is_new = is_after_last_load(position, commits, source)
    total_count, new_count, max_position = df.agg(
        count("*"), count_if(is_new), F.max(position)
    ).first()
    if total_count - new_count > previous_count:
        raise ValueError(
            f"{source} gained rows at or before {position_col} {high_water_mark}, which is loaded"
        )
    if not new_count:
        return None
    label = f"{source}-{total_count}-to-{str(max_position).encode().hex()}"
    return IncrementalLoad(df.filter(is_new & (position <= max_position)), label)
