"""Secrets in texts: credentials by their form, keys and tokens by their structure.

Assignments, access keys and long hex strings are told by their form alone.
Private keys and signed tokens are reported only when what they encode holds
together: the base64 or hex text is decoded, and the lengths nested in the key or
the token's header and claims must parse.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
FORMS = ("assign", "access", "hex")
KINDS = (*FORMS, "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

_OPENSSH = b"openssh-key-v1\0"
#: Base64 of what private keys start with: a DER sequence, or the OpenSSH name.
_KEY_START = re.compile(r"(?<![A-Za-z0-9+/=])(?:M[A-I]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{28}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b65792d763100)(?:[0-9A-Fa-f]{2}){24,}", re.IGNORECASE)
_BASE64_LINES = re.compile(r"[A-Za-z0-9+/\s]*={0,2}", re.ASCII)
#: Keys with longer content than two length bytes can tell are not in use.
_LONGEST_KEY = 4 + 0xFFFF


def _der_items(data: bytes, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """``(tag, start, end)`` of the values that fill ``data[start:end]``; ValueError if they don't."""
    while start < end:
        if start + 2 > end:
            raise ValueError("cut off")
        tag, size, at = data[start], data[start + 1], start + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 2 or at + wide > end:
                raise ValueError("no definite length")
            size, at = int.from_bytes(data[at : at + wide]), at + wide
        if at + size > end:
            raise ValueError("longer than what holds it")
        yield tag, at, at + size
        start = at + size


def _der_key_size(data: bytes) -> int:
    """Bytes of the RSA, EC or PKCS #8 private key that ``data`` starts with, or 0."""
    try:
        wide = data[1] & 0x7F if data[1] >= 0x80 else 0
        size = 2 + wide + (int.from_bytes(data[2 : 2 + wide]) if wide else data[1])
        if wide > 2 or size > len(data):
            return 0
        ((_, start, end),) = _der_items(data, 0, size)
        parts = list(_der_items(data, start, end))
        tags, version = [tag for tag, _, _ in parts], data[parts[0][1] : parts[0][2]]
        if tags[0] != 2 or version not in (b"\0", b"\1"):
            return 0
        if tags == [2] * 9 or tags[:2] == [2, 4]:  # RSA: nine numbers; EC: a version, then the secret
            return size
        if tags[:3] == [2, 0x30, 4]:  # PKCS #8: a version, the algorithm's name, the key
            name = next(_der_items(data, *parts[1][1:]))
            return size if name[0] == 6 else 0
    except (ValueError, IndexError, StopIteration):
        pass
    return 0


def _openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` starts with, or 0: all fields carry their length."""
    at = len(_OPENSSH)
    for field in ("cipher", "kdf", "kdf options", "number of keys", "public key", "private part"):
        if at + 4 > len(data):
            return 0
        number, at = int.from_bytes(data[at : at + 4]), at + 4
        if field == "number of keys":
            if number != 1:
                return 0
        else:
            at += number
    return at if at <= len(data) else 0


def private_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` starts with; 0 if there is none."""
    return _openssh_key_size(data) if data.startswith(_OPENSSH) else _der_key_size(data)


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _KEY_START.finditer(text):
        if m.start() < done:
            continue
        # Lines may be wrapped, so room is left for white space.
        run = _BASE64_LINES.match(text, m.start(), m.start() + 2 * _LONGEST_KEY)[0]
        letters = "".join(run.split()).rstrip("=")
        letters = letters[: len(letters) - (len(letters) % 4 == 1)]
        if size := private_key_size(base64.b64decode(letters + "=" * (-len(letters) % 4))):
            letter_places = [i for i, c in enumerate(run) if not c.isspace()]
            done = m.start() + letter_places[(size * 4 + 2) // 3 - 1] + 1
            while text.startswith("=", done):
                done += 1
            yield m.start(), done
    for m in _HEX_KEY.finditer(text):
        if size := private_key_size(bytes.fromhex(m[0])):
            yield m.start(), m.start() + 2 * size


def _claims(part: str) -> dict:
    """The JSON object that a token's part encodes; empty if it is none."""
    try:
        found = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    for m in _TOKEN.finditer(text):
        if isinstance(_claims(m[1]).get("alg"), str) and _claims(m[2]):
            yield m.span()


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in a text, in code points, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("private_key", *span) for span in _private_keys(text)]
    found += [("signed_token", *span) for span in _signed_tokens(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column | str) -> Column:
    """The secrets of a text, as an array of ``kind``, ``start`` and ``end``.

    Positions count code points, the end is exclusive. ``assign`` is a password,
    token or key that is given a value of eight characters or more, ``access`` a
    cloud access key, ``hex`` a run of 32 lower-case hex digits or more,
    ``private_key`` an RSA, EC, PKCS #8 or OpenSSH private key in base64 or hex,
    ``signed_token`` a web token with header, claims and signature. Secrets of
    two kinds may overlap. Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t)] for t in texts]
        return pd.Series(spans, texts.index, object)

    return find(text)
