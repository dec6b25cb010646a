"""Builders for small test corpora. All texts, labels and pages are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
# The operators' intermediate and output column names, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_fields _identity _overlap _remaining address carried_0 count draw fingerprint host Kept "
    "label n_words record row rule score shard size slot spans token_ids verdict a.b c`d"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ñu".split()
_STOP_WORDS = "the of and to a in".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic text that the quality operators treat as prose."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        random_word() + rng.choice([" "] * 18 + [", ", ".\n"]) for _ in range(words)
    ).strip()


BENCHMARK_ITEM = prose(-1_001, 30)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "a a a a a a a a",
    "same line\nsame line\n \n \nsame line\r\n",
    "no break here İstanbul ΣΑΣ é 😀 \x00 \x1c 漢字 #*$%&|<>",
    "x" * 30_000,
    prose(1),
    prose(1),
    prose(1).upper(),
    f"{prose(2)} {BENCHMARK_ITEM} {prose(3)}",
    prose(4, 40_000),
]


def make_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Omitted trailing columns are null."""
    columns = SCHEMAS[table]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns.items())
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned failure")

    return rows.coalesce(2).mapInArrow(fail_once, rows.schema)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by `doc_id`, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: object) -> object:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
