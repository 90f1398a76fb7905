import base64
import hashlib
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    packed,
    read_document_texts,
)
from tests.support import get_physical_plan
from tillroll.llm import queries
from tillroll.llm.bpe import SPLIT_PATTERN, ByteBpe, split_at_safe_boundaries
from tillroll.llm.tokens import token_ids_to_array, vocabulary_path


@pytest.fixture(scope="module")
def library():
    lines = Path(vocabulary_path(queries.RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, vocabulary_path(queries.RANK_FILE))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(" \t\n\r\x1c\x85\u00a0'stredvml19_.,!-é日、。²🙂", max_size=60),
    st.integers(1, 8),
)
def test_splitting_at_safe_boundaries_preserves_token_ids(library, text, chunk_chars):
    chunks = list(split_at_safe_boundaries(text, chunk_chars))

    assert "".join(chunks) == text
    assert [
        token for chunk in chunks for token in library.encode_ordinary(chunk)
    ] == library.encode_ordinary(text)


def test_splits_text_without_whitespace():
    assert max(map(len, split_at_safe_boundaries("日本語、" * 1000, 100))) < 110


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, bpe, library):
    rows = [*make_edge_case_documents(), (60, "ab\x1c1\u00a0" * 120_000)]
    actual = bpe.round_trip(documents(spark, rows)).collect()

    expected = [
        (doc_id, packed(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark, bpe):
    text = "a" + " " * 1_100_000 + "b"

    assert (
        bpe.decode(bpe.encode(documents(spark, [(1, text)]))).first().decoded
        == text.encode()
    )


def test_partial_utf8_tokens_decode_to_raw_bytes(spark, bpe, library):
    first, *rest = library.encode_ordinary("𓀀")
    tokens_df = documents(
        spark,
        [(1, packed([first])), (2, packed(rest)), (3, None)],
        "doc_id long, token_ids binary",
    )
    actual = sorted(bpe.decode(tokens_df).collect())

    assert rest and b"".join(row.decoded for row in actual) == "𓀀".encode()
    assert [
        ids
        for _, ids in sorted(
            tokens_df.select("doc_id", token_ids_to_array("token_ids")).collect()
        )
    ] == [[first], rest, []]


def test_empty_input_returns_no_rows(spark, bpe):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_query_hashes_every_document_in_one_encoding_pass(spark, small_data, library):
    result_df = queries.bpe_round_trip(spark, small_data)

    def compute_digests(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert get_physical_plan(result_df).count("MapInArrow") == 1
    assert sorted(result_df.collect()) == sorted(
        (doc_id, *compute_digests(text))
        for doc_id, text in read_document_texts(small_data).items()
    )
