import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fail_first_task_attempt,
    make_df,
    with_conflicting_columns,
)
from tickloom.llm import training_order
from tickloom.llm.bpe import get_tokenizer_path
from tickloom.llm.queries import BYTE_TOKENIZER
from tickloom.llm.training_order import (
    FeistelPermutation,
    read_sequences,
    iter_sequences_from,
    write_training_shards,
)

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shards_dir = tmp_path_factory.mktemp("sequences") / "shards"
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    return shards_dir, write_training_shards(
        docs, str(shards_dir), get_tokenizer_path(BYTE_TOKENIZER), 64, 600, 5
    )


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 257, 5000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=3)
    indices = np.arange(size)
    slots = permutation.slots_of(indices)
    assert sorted(slots) == list(indices) == list(permutation.sequences_at(slots))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    permutations = [
        indices,
        *(FeistelPermutation(len(indices), key).slots_of(indices) for key in (0, 1)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.03


def test_ordered_sequences_reconstruct_token_stream(spark, written):
    shards_dir, layout = written
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected_ids = [
        n
        for text in EDGE_CASE_TEXTS
        for n in [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID]
    ]
    rows = read_sequences(spark, str(shards_dir)).orderBy("sequence").collect()
    assert [n for row in rows for n in row.token_ids[: row.n_tokens]] == expected_ids
    assert set(rows[-1].token_ids[rows[-1].n_tokens :]) == {EOS_TOKEN_ID}
    slots = FeistelPermutation(layout.sequences, key=5).slots_of(
        np.arange(layout.sequences)
    )
    assert [row.slot for row in rows] == list(slots)


def test_reader_resumes_from_any_slot(spark, written):
    shards_dir, layout = written
    expected = [
        row.token_ids
        for row in read_sequences(spark, str(shards_dir)).orderBy("slot").collect()
    ]
    sizes = [file.stat().st_size for file in sorted(shards_dir.glob("shard-*.bin"))]
    assert len(sizes) > 2 and set(sizes[:-1]) == {600 * layout.record.itemsize}
    for slot in (0, 599, 600, 777, layout.sequences - 1, layout.sequences):
        assert [
            ids.tolist() for ids in iter_sequences_from(str(shards_dir), slot)
        ] == expected[slot:]


def test_corrupt_record_raises_checksum_error(written):
    shards_dir, layout = written
    # Flip one bit to simulate corruption.
    data = bytearray((shards_dir / "shard-000000.bin").read_bytes())
    data[40] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        layout.records_in(bytes(data))


def test_duplicate_rows_and_null_ids_are_each_written_once_despite_retries(
    spark, tmp_path
):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None)]
    docs = fail_first_task_attempt(make_df(spark, "documents", rows))
    write_training_shards(
        docs, f"{tmp_path}/shards", get_tokenizer_path(BYTE_TOKENIZER), 7
    )
    assert (
        sorted(*iter_sequences_from(f"{tmp_path}/shards"))
        == [64] * 3 + [EOS_TOKEN_ID] * 4
    )


@pytest.mark.parametrize("adaptive", [True, False])
def test_every_document_is_encoded_once(spark, tmp_path, set_conf, adaptive):
    set_conf("spark.sql.adaptive.enabled", adaptive)
    docs = make_documents_df(spark, ["a a a"] * 40)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    path = f"{tmp_path}/shards"
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    write_training_shards(
        docs.mapInArrow(count_rows, docs.schema), path, tokenizer_path, 4, 16
    )
    assert rows_read.value == 40
    assert [ids.tolist() for ids in iter_sequences_from(path)] == [
        [64, 257, 257, EOS_TOKEN_ID]
    ] * 40


def test_token_ids_are_unpersisted_before_writing_shards(spark, tmp_path, monkeypatch):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    still_persisted = []
    original_write = training_order._write_shards

    def spy_write_shards(*args):
        still_persisted.append(get_persisted_rdd_ids() - initial_rdd_ids)
        original_write(*args)

    monkeypatch.setattr(training_order, "_write_shards", spy_write_shards)
    docs = make_documents_df(spark, ["a a a"] * 40)
    write_training_shards(
        docs, f"{tmp_path}/shards", get_tokenizer_path(BYTE_TOKENIZER), 4, 16
    )
    assert still_persisted == [set()]
