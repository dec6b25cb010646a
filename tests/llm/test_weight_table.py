"""Tests for the word-level weight table: disk usage, shuffle size and lossless packing."""

import os
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, prose
from tickloom.llm.language_model import train_language_model
from tickloom.llm.packing import pack_block, unpack_blocks
from tickloom.llm.weight_table import (
    GRADIENT_DTYPES,
    WEIGHT_DTYPES,
    assign_slices,
    sum_entries,
)
from tickloom.sources import workspace


@pytest.fixture(scope="module", autouse=True)
def own_shared_folder(spark):
    """Stage tables in this session's checkpoint directory to isolate them from other sessions."""
    workspace.shared_folder(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            workspace, "shared_folder", lambda _: spark.sparkContext.getCheckpointDir()
        )
        yield


def get_scratch_file_sizes(spark):
    """Return file sizes by path for the checkpoint directory and the executor's local directories."""
    sc, sizes = spark.sparkContext, {}
    local_dirs = sc._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    for root_dir in (sc.getCheckpointDir(), *local_dirs):
        for dirpath, _, filenames in os.walk(root_dir.removeprefix("file:")):
            for path in (os.path.join(dirpath, filename) for filename in filenames):
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
    return sizes


def bytes_added(spark, sizes_before):
    return sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in sizes_before
    )


@pytest.fixture(scope="module")
def trained(spark):
    """Return synthetic documents, a model trained on them and the bytes training left on disk."""
    docs = make_documents_df(spark, [prose(seed, 400) for seed in range(200)]).coalesce(
        1
    )
    sizes_before = get_scratch_file_sizes(spark)
    model = train_language_model(docs, updates=2, hash_bits=4)
    return docs, model, bytes_added(spark, sizes_before)


def test_disk_usage_after_training_is_bounded(trained):
    _, model, disk_bytes = trained
    assert disk_bytes < 120 * model.train_tokens


def test_scoring_leaves_no_weights_on_disk(spark, trained):
    docs, model, _ = trained
    sizes_before = get_scratch_file_sizes(spark)
    scores_df = model.score(docs)
    assert bytes_added(spark, sizes_before) < 10 * model.train_tokens
    assert sorted(row.doc_id for row in scores_df.collect()) == list(range(200))


def test_only_requested_weights_are_shuffled(spark, trained):
    _, model, _ = trained
    sliced_df = assign_slices(make_documents_df(spark, [prose(0, 10)]), 1)
    sizes_before = get_scratch_file_sizes(spark)
    result = model.weights.map(
        sliced_df,
        model.vocabulary.needed_rows,
        lambda _, weights: pa.table({"entries": [len(weights[0])]}),
        "entries long",
    )
    assert result.collect()[0].entries > 100
    assert bytes_added(spark, sizes_before) < 100_000


@pytest.mark.parametrize("kinds", [WEIGHT_DTYPES[:1], WEIGHT_DTYPES, GRADIENT_DTYPES])
def test_packing_round_trip_is_lossless(kinds):
    row_keys = [0, 0, 1, 2**32, 2**33, 2**63, 2**64 - 1, 2**64 - 1]
    choices = [0, 15, 0, 254, 255, 256, 7, 2**32 - 1]
    masses = [0, 0, 1.1, 0, 0, 0, 3e9, 2.1]
    values = [0.0, -0.0, 1e-45, -0.3, 1, np.inf, np.nan, 1 / 3]
    columns = list(
        map(np.array, (row_keys, choices, masses, values, values[::-1], masses), kinds)
    )
    block_slices = slice(0, 6), slice(6, 6), slice(6, 7), slice(7, 8)
    unpacked = unpack_blocks(
        [pack_block([column[s] for column in columns]) for s in block_slices], kinds
    )
    assert [(c.dtype, c.tobytes()) for c in unpacked] == [
        (c.dtype, c.tobytes()) for c in columns
    ]


def test_entries_with_adjacent_row_keys_are_summed_separately():
    row_keys = np.array([6, 5, 6, 5], np.uint64)
    choices = np.array([1, 2, 1, 0], np.uint32)
    totals = sum_entries([row_keys, choices, np.zeros(4), np.array([1.0, 2, 4, 8])])
    assert np.column_stack(totals).tolist() == [
        [5, 0, 0, 8],
        [5, 2, 0, 2],
        [6, 1, 0, 5],
    ]
