"""Structural checks that detect private keys and signed JWTs in decoded bytes."""

import json
from collections.abc import Sequence

# DER tags used in private keys (ITU-T X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_MIN_KEY_BYTES = 16

# Valid signature lengths for each JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | {
    f"{family}{bits}": range(128, 1025)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def _parse_der_elements(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse DER elements into tags and contents; return empty lists unless they span ``data`` exactly."""
    tags, contents, offset = [], [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        tags.append(tag)
        contents.append(data[offset : offset + length])
        offset += length
    return (tags, contents) if offset == len(data) else ([], [])


def _is_der_key(data: bytes, may_wrap: bool = True) -> bool:
    tags, contents = _parse_der_elements(data)
    if tags != [_SEQUENCE]:
        return False
    tags, contents = _parse_der_elements(contents[0])
    if (
        tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6
    ):  # RSA (PKCS #1) or DSA: version, modulus
        return contents[0] in (b"\0", b"\1") and len(contents[1]) >= _MIN_KEY_BYTES
    if tags[:2] == [_INTEGER, _OCTET_STRING]:  # Elliptic curve (SEC 1): version, scalar
        return contents[0] == b"\1" and len(contents[1]) >= _MIN_KEY_BYTES
    if tags == [_SEQUENCE, _OCTET_STRING]:  # Encrypted PKCS #8: cipher, ciphertext
        cipher_tags, cipher = _parse_der_elements(contents[0])
        return cipher_tags[:1] == [_OBJECT_ID] and cipher[0].startswith(
            _PBE_OID_PREFIXES
        )
    if may_wrap and tags[:3] == [
        _INTEGER,
        _SEQUENCE,
        _OCTET_STRING,
    ]:  # PKCS #8: version, algorithm, key
        inner_tags, inner_contents = _parse_der_elements(contents[2])
        is_raw_key = (
            inner_tags in ([_OCTET_STRING], [_INTEGER])
            and len(inner_contents[0]) >= _MIN_KEY_BYTES
        )
        return _parse_der_elements(contents[1])[0][:1] == [_OBJECT_ID] and (
            is_raw_key or _is_der_key(contents[2], may_wrap=False)
        )
    return False


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private parts, no extra bytes."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    if not data.startswith(_OPENSSH_MAGIC):
        return False
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)


def is_private_key(data: bytes) -> bool:
    """Check whether ``data`` is exactly one private key with consistent nested lengths.

    Public keys and certificates do not match because they are not secret.
    """
    return _is_der_key(data) or _is_openssh_key(data)


def is_signed_jwt(parts: Sequence[bytes]) -> bool:
    """Check whether the three decoded JWT parts have a JSON header whose algorithm matches the signature length."""
    header, _, signature = parts
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )
