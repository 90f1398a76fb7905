import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_edge_case_documents,
    packed,
    generate_text,
    read_document_texts,
)
from tillroll.llm import queries, tokens
from tillroll.llm.packing import pack_documents, assemble_sequences
from tillroll.llm.tokens import DocumentTokenizer, TextEncoder, vocabulary_path

EDGE_CASE_TEXT_STRATEGY = st.text(" \t\n\x0b\x1c\x85\u00a0'sSΣİ1.\u0301é日")
LATIN_TEXT_STRATEGY = st.text(
    st.sampled_from("  aZ.,?!") | st.characters(min_codepoint=0xA0, max_codepoint=0xFF)
)


@pytest.fixture(scope="module")
def encoder_and_library():
    tokenizer_json = Path(queries.load_training_tokenizer().path).read_text("utf-8")
    return TextEncoder(tokenizer_json, end_id=1), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | LATIN_TEXT_STRATEGY | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, reference_tokenizer = encoder_and_library
    expected = [
        packed([*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for text in texts
    ]

    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_handles_cache_eviction_and_whitespace_sensitive_tokenizers(
    monkeypatch, name
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    tokenizer = DocumentTokenizer(vocabulary_path(name), 7)
    texts = [generate_text(300, 1), *EDGE_CASE_TEXTS[1:], generate_text(300, 2)]
    encoder = TextEncoder(Path(tokenizer.path).read_text("utf-8"), tokenizer.end_id)

    actual = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]

    assert actual == list(map(packed, reference_token_ids(tokenizer, texts)))


def test_pieces_are_contiguous_and_contain_every_token_once(spark):
    rows = make_edge_case_documents()
    tokenizer = queries.load_training_tokenizer()
    seq_length = 100
    pieces = sorted(
        pack_documents(documents(spark, rows), tokenizer, seq_length).collect(),
        key=lambda p: (p.sequence_id, p.offset),
    )

    global_offset, reconstructed = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, seq_length)
        assert (
            0 < piece.length == len(piece.token_ids) // 4 <= seq_length - piece.offset
        )
        if piece.start == 0:
            reconstructed.append([piece.doc_id, piece.doc_tokens, b""])
        assert piece.start == len(reconstructed[-1][2]) // 4
        reconstructed[-1][2] += piece.token_ids
        global_offset += piece.length
    expected = zip(rows, reference_token_ids(tokenizer, (text for _, text in rows)))
    assert Counter(map(tuple, reconstructed)) == Counter(
        (doc_id, len(ids), packed(ids)) for (doc_id, _), ids in expected
    )


@pytest.mark.parametrize(
    ("n_words", "last_length", "padding"), [(6, 3, 5), (7, 4, 0), (11, 8, 0)]
)
def test_pads_only_last_sequence_unless_its_length_is_a_power_of_two(
    spark, n_words, last_length, padding
):
    tokenizer = queries.load_training_tokenizer()
    texts = ["the " * 3, "and " * n_words]
    pieces = pack_documents(
        documents(spark, enumerate(texts)).orderBy("doc_id"), tokenizer, 8
    )
    first, last = sorted(assemble_sequences(pieces, 8, pad_id=9).collect())

    assert (first.n_tokens, last.n_tokens) == (8, last_length)
    assert first.token_ids + last.token_ids == packed(
        [*sum(reference_token_ids(tokenizer, texts), []), *[9] * padding]
    )
    assert [*first.boundaries, *last.boundaries] == [
        (0, 4, 0, 0),
        (4, 4, 1, 0),
        (0, last_length, 1, 4),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), queries.load_training_tokenizer())
        ).collect()
        == []
    )


def test_query_checksums_each_piece_of_every_document(spark, small_data):
    texts = read_document_texts(small_data)
    token_ids_by_doc = dict(
        zip(
            texts,
            reference_token_ids(queries.load_training_tokenizer(), texts.values()),
        )
    )
    token_counts = defaultdict(int)
    pieces = queries.packed_pieces(spark, small_data).collect()

    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            packed(
                token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    assert (
        max(piece.sequence_id for piece in pieces)
        == (sum(token_counts.values()) - 1) // 2048
    )
