"""Byte-level BPE using a tiktoken rank file: encode text to token ids and decode token ids to raw bytes."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillroll.llm.columns import sanitize_text
from tillroll.llm.tokens import TOKEN_ID_DTYPE
from tillroll.llm.workers import WorkerSingleton, transform_values

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768

# No SPLIT_PATTERN match crosses the start of whitespace or a transition from a letter or digit to punctuation, and no
# match ending there looks further ahead. Splitting at these boundaries therefore leaves the token ids unchanged.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)
# The regex engine inside tiktoken overflows its stack on a match of a million characters.
_MAX_CHARS_PER_CALL = 500_000


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _BpeCodec:
    def __init__(self, rank_file: bytes, chunk_chars: int):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._chunk_chars = chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _chunk_ids(self, chunk: str) -> bytes:
        if len(chunk) <= _MAX_CHARS_PER_CALL:
            encoding, parts = self._splitting, [chunk]
        else:
            encoding, parts = self._unsplit, regex.findall(SPLIT_PATTERN, chunk)
        return b"".join(
            encoding.encode_to_numpy(part, disallowed_special=()).astype(TOKEN_ID_DTYPE)
            for part in parts
        )

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(self._chunk_ids, split_at_safe_boundaries(text, self._chunk_chars))
        )

    def decode(self, token_ids: bytes) -> bytes:
        ids = np.frombuffer(token_ids, TOKEN_ID_DTYPE)
        step = self._chunk_chars
        return b"".join(
            self._splitting.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitize_text("text").alias("text"))


class ByteBpe:
    """Byte-level BPE tokenizer using the rank file at ``rank_path``, which only needs to exist on the driver.

    Encoding and decoding return one row per input row, including duplicates and null ``doc_id`` values, without a
    shuffle.
    """

    def __init__(
        self, spark: SparkSession, rank_path: str, chunk_chars: int = CHUNK_CHARS
    ):
        self._coder = WorkerSingleton(
            spark,
            partial(_BpeCodec, chunk_chars=chunk_chars),
            Path(rank_path).read_bytes(),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``token_ids`` of the full text; null or empty text yields no tokens.

        No special tokens are used. Long text is encoded in chunks, producing the same ids as a single call.
        """
        codec = self._coder
        return transform_values(
            _select_texts(docs),
            lambda text: (codec.get().encode(text),),
            "token_ids binary",
        )

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``decoded`` bytes of ``token_ids``; null is treated as empty and unknown ids fail.

        The output is raw bytes because a token window may start or end within a multi-byte character.
        """
        codec = self._coder
        ids = tokens.select(
            "doc_id", coalesce("token_ids", lit(b"")).alias("token_ids")
        )
        return transform_values(
            ids, lambda token_ids: (codec.get().decode(token_ids),), "decoded binary"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one Python worker per task, returning ``doc_id``, ``token_ids`` and ``decoded``."""
        codec = self._coder

        def encode_and_decode(text: str) -> tuple[bytes, bytes]:
            token_ids = codec.get().encode(text)
            return token_ids, codec.get().decode(token_ids)

        return transform_values(
            _select_texts(docs), encode_and_decode, "token_ids binary, decoded binary"
        )
