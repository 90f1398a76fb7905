"""Token id utilities and the tokenizer shared by sequence packing and token files.

A ``token_ids`` column is binary and contains little-endian unsigned 32-bit integers. Spark shuffles, slices and hashes
it as a single value, avoiding the per-element overhead of an array. Use ``token_ids_to_array`` to unpack it.
"""

import os
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer
from tokenizers.models import Model

from tillroll.errors import MissingInputError
from tillroll.llm.workers import WorkerSingleton, byte_lengths, limit_arrow_batch_size

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_BYTES = TOKEN_ID_DTYPE.itemsize
MAX_REMEMBERED_WORDS = 400_000

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD_PATTERN = f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
_PROBE_TEXT = (
    f" Two  words,\tit's\r\n\n12 \x0b3\x0c(é) {_LATIN_LETTERS}{_TRAILING_PUNCTUATION} "
    + ". ".join(_LATIN_LETTERS)
)
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def token_count(token_ids: Column | str) -> Column:
    return (octet_length(token_ids) / TOKEN_ID_BYTES).cast("long")


def flatten_token_ids(token_ids: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all token ids and the token count of each row. The column must not contain nulls."""
    return (
        np.frombuffer(b"".join(token_ids.to_pylist()), TOKEN_ID_DTYPE),
        byte_lengths(token_ids) // TOKEN_ID_BYTES,
    )


def unflatten_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split flat token ids into one binary value per row; the inverse of ``flatten_token_ids``."""
    offsets = np.concatenate([[0], np.cumsum(counts) * TOKEN_ID_BYTES]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def token_ids_to_array(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an ``array<long>`` column. Null becomes an empty array."""

    @arrow_udf("array<long>")
    def unpack(packed: pa.Array) -> pa.Array:
        ids, counts = flatten_token_ids(packed.fill_null(b""))
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(counts)]), ids.astype(np.int64)
        )

    return unpack(token_ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _library_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_with_model(model: Model, letters: str) -> bytes:
    byte_level_text = (
        letters
        if letters.isascii()
        else letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )
    return _pack_ids([token.id for token in model.tokenize(byte_level_text)])


class _TokenIdCache(dict):
    """Bounded per-worker cache that maps words to their packed token ids."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode(word)
        return ids

    def of(self, words: pa.StringArray) -> pa.BinaryArray:
        if len(self) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self) - MAX_REMEMBERED_WORDS * 3 // 4):
                self.popitem()
        dict_encoded = words.dictionary_encode()
        ids = [
            self[word]
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)


class TextEncoder:
    """Encodes texts to the same token ids as the underlying tokenizer and appends ``end_id`` to each.

    The ``tokenizers`` library spends most of its time on normalization and pre-tokenization. A byte-level tokenizer
    that lowercases and drops whitespace, detected with a probe text, encodes each word independently. In that case it
    is called only on cache misses, and words made of Latin letters go directly to its model. All other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end = _pack_ids([end_id])
        self._library_ids = partial(_library_ids, tokenizer)
        # Neither cache forms a reference cycle with the encoder, so both are freed as soon as the worker switches jobs.
        self._letter_runs = _TokenIdCache(partial(_encode_with_model, tokenizer.model))
        self._other_words = _TokenIdCache(self._library_ids)
        self._encodes_by_word = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._library_ids(_PROBE_TEXT)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        if self._encodes_by_word:
            ids = self._word_by_word(texts)
        else:
            ids = pa.array(map(self._library_ids, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _word_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_simple = pc.match_substring_regex(
            dict_encoded.dictionary, _SIMPLE_WORD_PATTERN
        )
        letters = pc.if_else(
            is_simple,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, _TRAILING_PUNCTUATION)),
            "",
        )
        remainders = pc.if_else(
            is_simple, pc.utf8_ltrim(distinct_words, _LATIN_LETTERS), distinct_words
        )
        ids = pc.binary_join_element_wise(
            self._letter_runs.of(letters), self._other_words.of(remainders), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )


@dataclass(frozen=True)
class DocumentTokenizer:
    """Path to a ``tokenizers`` JSON file and the end-of-document token id. Only the driver needs the file."""

    path: str
    end_id: int

    def on_workers(self, spark: SparkSession) -> WorkerSingleton[TextEncoder]:
        limit_arrow_batch_size(spark)
        return WorkerSingleton(
            spark,
            partial(TextEncoder, end_id=self.end_id),
            Path(self.path).read_text("utf-8"),
        )
