"""All keys, tokens and passwords here are dummy test values. The keys are well-formed but cryptographically invalid."""

import base64
import hashlib
import json
import re
import textwrap
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, make_edge_case_documents, read_document_texts
from tillroll.llm import queries
from tillroll.llm.secrets import REGEX_KINDS, find_secrets, redact_secrets, scan_secrets


def reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_dummy_bytes(n_bytes):
    return hashlib.shake_128(b"made up").digest(n_bytes)


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_wrapped_base64(data):
    return "\n".join(textwrap.wrap(encode_base64(data), 64))


def encode_pem(label, data, headers=""):
    return f"-----BEGIN {label}-----\n{headers}{encode_wrapped_base64(data)}\n-----END {label}-----"


def make_jwt(header, signature_bytes):
    parts = [
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        make_dummy_bytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


VERSION = encode_der(0x02, b"\0")
ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
RSA_KEY = encode_der(0x30, VERSION, *[encode_der(0x02, make_dummy_bytes(64))] * 8)
EC_KEY = encode_der(
    0x30, encode_der(0x02, b"\1"), encode_der(0x04, make_dummy_bytes(32))
)
ENCRYPTED_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(0x04, make_dummy_bytes(64)),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(make_dummy_bytes(51), make_dummy_bytes(136))
)
CIPHER_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"

VALID_SECRETS = [
    ("private_key", encode_pem("RSA PRIVATE KEY", RSA_KEY)),
    (
        "private_key",
        encode_pem(
            "PRIVATE KEY",
            encode_der(0x30, VERSION, ALGORITHM, encode_der(0x04, RSA_KEY)),
        ).replace("\n", "\\n"),
    ),
    ("private_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_KEY)),
    (
        "private_key",
        encode_pem("RSA PRIVATE KEY", make_dummy_bytes(320), CIPHER_HEADERS),
    ),
    ("private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY)),
    (
        "private_key",
        encode_base64(
            encode_der(
                0x30,
                VERSION,
                ALGORITHM,
                encode_der(0x04, encode_der(0x04, make_dummy_bytes(32))),
            )
        ),
    ),
    ("private_key", encode_wrapped_base64(RSA_KEY)),
    ("private_key", EC_KEY.hex().upper()),
    ("signed_token", make_jwt({"alg": "HS256"}, 32)),
    ("signed_token", make_jwt({"typ": "JWT", "alg": "RS256"}, 256)),
    ("encoded_secret", encode_base64(b"password: made-up-for-the-test")),
    (
        "encoded_secret",
        encode_base64(
            encode_base64(encode_pem("EC PRIVATE KEY", EC_KEY).encode()).encode()
        ),
    ),
]
FALSE_POSITIVE_CASES = [
    encode_pem("RSA PRIVATE KEY", RSA_KEY[:-1]),
    encode_pem("RSA PRIVATE KEY", RSA_KEY[:8] + b"\x41" + RSA_KEY[9:]),
    encode_pem("RSA PRIVATE KEY", make_dummy_bytes(321), CIPHER_HEADERS),
    encode_pem(
        "PUBLIC KEY",
        encode_der(0x30, ALGORITHM, encode_der(0x03, make_dummy_bytes(33))),
    ),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY + b"\0"),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----",
    make_jwt({"alg": "HS256"}, 31),
    make_jwt({"alg": "none"}, 0),
    make_jwt(["alg"], 32),
    encode_base64(make_dummy_bytes(300)),
    encode_base64(b"an ordinary sentence, only encoded"),
    encode_base64(b"[" * 99_999) + ".a.b",
]


def find_validated_spans(text):
    return [span for span in find_secrets(text) if span[0] not in REGEX_KINDS]


@pytest.mark.parametrize(
    ("kind", "secret"), VALID_SECRETS, ids=range(len(VALID_SECRETS))
)
def test_well_formed_secrets_pass_validation(kind, secret):
    assert find_validated_spans(f"🙂 see:\n{secret}\nand so on.") == [
        (kind, 7, 7 + len(secret))
    ]


@pytest.mark.parametrize(
    "lookalike", FALSE_POSITIVE_CASES, ids=range(len(FALSE_POSITIVE_CASES))
)
def test_false_positives_fail_validation(lookalike):
    assert find_validated_spans(f"see:\n{lookalike}\nand so on.") == []


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "token|API_KEY|toKen|ſecret|=|:| |'|\n|AKIA|ABCDEFG|0123abcd|é".split("|")
        )
    )
)
def test_regex_spans_equal_length_filtered_reference_matches(parts):
    text = "".join(parts)

    assert [
        span for span in find_secrets(text) if span[0] in REGEX_KINDS
    ] == reference_spans(text)


def test_prefilter_misses_no_secrets_and_scan_handles_edge_case_rows(spark):
    long_runs = [
        "A" * 1_000_000,
        "token" + " " * 500_000 + "a" * 30,
        "eyJ" * 200_000,
        ("A" * 64 + "\n") * 10_000,
    ]
    texts = [
        *(secret for _, secret in VALID_SECRETS),
        *long_runs,
        "AKIA" + "X" * 14,
        "f" * 16,
        "Token:" + "x" * 12,
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]

    actual = scan_secrets(documents(spark, rows)).collect()

    expected = Counter(
        (doc_id, tuple(find_secrets(text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in actual)
        == expected
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    texts = [
        f'é token = "{"ab" * 20}", AKIA{"X" * 16}!',
        f"{VALID_SECRETS[0][1]} end",
        "clean text",
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts))

    redacted = redact_secrets(docs, "<gone>")

    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == [
        'é <gone>", <gone>!',
        "<gone> end",
        *texts[2:],
    ]


def test_query_reports_findings_for_every_document(spark, medium_data):
    def build_expected_report(text):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        return (
            *(counts[kind] for kind in REGEX_KINDS),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = sorted(queries.secret_findings(spark, medium_data).collect())

    assert any(row.n_assign for row in actual)
    assert actual == sorted(
        (doc_id, *build_expected_report(text))
        for doc_id, text in read_document_texts(medium_data).items()
    )
