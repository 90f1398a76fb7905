"""Secret scanning: three regex detectors, plus detectors that decode candidates and validate their structure.

The regex kinds are ``assign`` (a credential assignment), ``access`` (an AWS access key ID) and ``hex``. The validated
kinds are ``private_key`` (PEM, raw base64 or hex), ``signed_token`` (a JSON Web Token) and ``encoded_secret`` (base64-
or hex-encoded text that itself contains a secret). Results never include the secret values.
"""

import base64
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from tillroll.llm.columns import sanitize_text
from tillroll.llm.key_formats import is_private_key, is_signed_jwt
from tillroll.llm.workers import limit_arrow_batch_size

REGEX_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*REGEX_KINDS, "private_key", "signed_token", "encoded_secret")
REDACTED = "[REDACTED]"

Span = tuple[str, int, int]

_MIN_VALUE_CHARS = 12
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_SECRET_PATTERN = re.compile(r"[0-9a-f]{16,}")

_PEM_BOUNDARY_PATTERN = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]{1,40}-----")
_LINE_BREAK_PATTERN = re.compile(r"\s|\\[rn]")
_LEGACY_CIPHER_PATTERN = re.compile(
    r"Proc-Type: 4,ENCRYPTED(?:\s|\\[rn])+DEK-Info: [A-Z0-9-]+,((?:[0-9A-F]{16}){1,2})"
)
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_WRAPPED_BASE64_PATTERN = re.compile(
    r"^(?:[ \t]*[A-Za-z0-9+/]{60,76}\r?\n)+(?:[ \t]*[A-Za-z0-9+/]+={0,2})?",
    re.MULTILINE,
)
_HEX_ENCODED_PATTERN = re.compile(r"[0-9A-Fa-f]{36,}")
_JWT_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]*+){2,}"
)
# Every secret span contains a match for one of these patterns, so texts without a match can skip the full scan.
_PREFILTER_PATTERN = "|".join(
    pattern.pattern
    for pattern in (
        _ASSIGNMENT_PATTERN,
        _AWS_ACCESS_KEY_PATTERN,
        _HEX_SECRET_PATTERN,
        _PEM_BOUNDARY_PATTERN,
        _BASE64_PATTERN,
    )
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def _find_regex_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_VALUE_CHARS
    )
    yield from (
        ("access", *match.span()) for match in _AWS_ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (("hex", *match.span()) for match in _HEX_SECRET_PATTERN.finditer(text))


def _is_pem_key(body: str) -> bool:
    """Check whether a PEM body is a private key or, if encrypted, a multiple of the block size its header implies."""
    cipher_header = _LEGACY_CIPHER_PATTERN.search(body)
    data = _decode_base64(
        _LINE_BREAK_PATTERN.sub(
            "", body[cipher_header.end() :] if cipher_header else body
        )
    )
    return (
        bool(data) and len(data) % (len(cipher_header[1]) // 2) == 0
        if cipher_header
        else is_private_key(data)
    )


def _find_pem_keys(text: str) -> Iterator[Span]:
    boundaries = list(_PEM_BOUNDARY_PATTERN.finditer(text))
    for begin, end in zip(boundaries, boundaries[1:]):
        if (begin[1], end[1]) == ("BEGIN", "END") and _is_pem_key(
            text[begin.end() : end.start()]
        ):
            yield "private_key", begin.start(), end.end()


def _find_signed_jwts(text: str) -> Iterator[Span]:
    for match in _JWT_CANDIDATE_PATTERN.finditer(text):
        segments = match[0].split(".")
        starts = list(
            accumulate(
                (len(segment) + 1 for segment in segments), initial=match.start()
            )
        )
        decoded = list(map(_decode_base64, segments))
        for index in range(len(segments) - 2):
            if is_signed_jwt(decoded[index : index + 3]):
                yield "signed_token", starts[index], starts[index + 3] - 1


def _find_encoded_spans(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and decoded bytes of each base64 or hex candidate."""
    for match in _WRAPPED_BASE64_PATTERN.finditer(text):
        # The word after the last full line may not be part of the base64 data, so try with and without it.
        for candidate in {match[0].rstrip(), match[0].rpartition("\n")[0].rstrip()}:
            end = match.start() + len(candidate)
            yield end - len(candidate.lstrip()), end, _decode_base64(
                _LINE_BREAK_PATTERN.sub("", candidate)
            )
    yield from (
        (*match.span(), _decode_base64(match[0]))
        for match in _BASE64_PATTERN.finditer(text)
    )
    yield from (
        (*match.span(), bytes.fromhex(match[0]))
        for match in _HEX_ENCODED_PATTERN.finditer(text)
        if len(match[0]) % 2 == 0
    )


def _contains_secret(data: bytes) -> bool:
    """Recursively scan decoded bytes for a secret, ignoring ``hex`` matches as too weak a signal.

    Decoding always shortens the text, so the recursion terminates at any nesting depth.
    """
    try:
        return any(kind != "hex" for kind, _, _ in find_secrets(data.decode()))
    except UnicodeDecodeError:
        return False


def _find_validated_spans(text: str) -> Iterator[Span]:
    """Yield the validated spans, skipping any that are fully contained in another."""
    spans = [*_find_pem_keys(text), *_find_signed_jwts(text)]
    max_end = 0
    for start, end, data in set(_find_encoded_spans(text)):
        if is_private_key(data):
            spans.append(("private_key", start, end))
        elif _contains_secret(data):
            spans.append(("encoded_secret", start, end))
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], SECRET_KINDS.index(span[0]))
    ):
        if end > max_end:
            max_end = end
            yield kind, start, end


def find_secrets(text: str) -> list[Span]:
    """Return all secret spans in the text, sorted by start offset and then by ``SECRET_KINDS`` order."""
    return sorted(
        [*_find_regex_spans(text), *_find_validated_spans(text)],
        key=lambda span: (span[1], SECRET_KINDS.index(span[0])),
    )


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that do not match the prefilter with empty strings, using a single linear-time scan."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan each document's full text for secrets and return ``doc_id`` and ``spans``.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Spans of different kinds may
    overlap. A null or empty text has no spans. Returns one row per input row, including duplicates and rows with a
    null ``doc_id``.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text) if text else [] for text in _prefilter_texts(texts)],
            _SPANS_TYPE,
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", scan(sanitize_text("text")).alias("spans"))


def _redact_text(text: str, replacement: str) -> str | None:
    """Replace each group of overlapping secret spans with ``replacement``. Return None if there are no spans."""
    segments, max_end = [], 0
    for _, start, end in find_secrets(text):
        if start >= max_end:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return replacement.join([*segments, text[max_end:]]) if segments else None


def redact_secrets(docs: DataFrame, replacement: str = REDACTED) -> DataFrame:
    """Replace every secret span in ``text`` with ``replacement``, preserving all rows and columns.

    Null texts and texts without secrets are left unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(text, replacement) if text else None
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", coalesce(redact(sanitize_text("text")), "text"))
