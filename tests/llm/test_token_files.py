import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    packed,
    generate_text,
    read_document_texts,
)
from tillroll.errors import JobError, MissingInputError
from tillroll.llm import pfor, queries, workers
from tillroll.llm.token_files import TokenFile, read_token_files, write_token_files


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(seed, n_values, bits, percentile):
    rng = np.random.default_rng(seed)
    outliers = rng.integers(0, 2**32, n_values) >> rng.integers(0, 32)
    values = np.where(
        rng.random(n_values) < 0.05, outliers, rng.integers(0, 2**bits, n_values)
    ).astype("<u4")

    encoded, sizes = pfor.encode(values, percentile)

    assert (
        pfor.decode(encoded, np.cumsum(sizes) - sizes)[:n_values].tolist()
        == values.tolist()
    )


def test_pfor_packs_offsets_from_minimum_and_stores_outlier_as_exception():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (0x1234 << 2) + 1

    encoded, _ = pfor.encode(values)

    header = bytes([0xE8, 3, 0, 0, 2, 1, 2])
    low_bits = bytes([0b11100100] * 32)
    exception = bytes([5, 0x34, 0x12])
    assert encoded.tobytes() == header + low_bits + exception
    assert pfor.encode(np.full(128, 2**32 - 1))[1].tolist() == [len(header)]


def test_edge_case_rows_round_trip_in_order_ignoring_orphan_file(spark, tmp_path):
    rows = make_edge_case_documents()
    tokenizer = queries.load_training_tokenizer()
    output_dir = tmp_path / "with blank é"
    manifest = write_token_files(
        documents(spark, rows), tokenizer, str(output_dir)
    ).collect()
    # Simulate a partial file left by a failed task.
    (output_dir / "part-000000-lost.pfor").write_bytes(b"cut off")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    token_ids = reference_token_ids(tokenizer, (text for _, text in rows))
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, token_ids), initial=0),
        map(packed, token_ids),
    )
    assert read_token_files(spark, str(output_dir)).orderBy("start").collect() == list(
        expected
    )
    assert all(
        (output_dir / file.name).stat().st_size == file.n_bytes for file in manifest
    )
    assert sum(file.n_bytes for file in manifest) < 2.2 * sum(map(len, token_ids))


def test_reads_doc_id_range_across_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 1000)
    docs_df = documents(
        spark, [(doc_id * 10, generate_text(60, doc_id)) for doc_id in range(100)]
    )
    manifest_df = write_token_files(
        docs_df, queries.load_training_tokenizer(), str(tmp_path), tokens_per_file=500
    )
    all_rows = sorted(read_token_files(spark, str(tmp_path)).collect())

    assert manifest_df.count() > 12
    assert [row.start for row in all_rows][1:] == list(
        accumulate(len(r.token_ids) // 4 for r in all_rows)
    )[:-1]
    assert (
        sorted(read_token_files(spark, str(tmp_path), (305, 520)).collect())
        == all_rows[31:53]
    )


def test_handles_empty_incomplete_and_existing_output(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer = queries.load_training_tokenizer()
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))

    write_token_files(empty_df, tokenizer, str(tmp_path))

    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(JobError, match="not empty"):
        write_token_files(empty_df, tokenizer, str(tmp_path))
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(b"cut off"))


def test_stored_tokens_query_returns_all_documents(spark, small_data):
    texts = dict(sorted(read_document_texts(small_data).items()))
    token_ids = reference_token_ids(queries.load_training_tokenizer(), texts.values())
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, map(packed, token_ids)),
    )

    assert sorted(queries.stored_tokens(spark, small_data).collect()) == list(expected)
