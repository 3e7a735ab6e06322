import base64
import json
import random
import re
import struct

from ridgeline.llm.secret_scan import FORMS, find_secrets, secret_spans

# All keys, tokens and passwords here are made up for the tests.


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + struct.pack(">H", len(body))
    return bytes([tag]) + size + body


NUMBERS = [random.Random(3).randbytes(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)]
RSA = der(0x30, der(2, b"\0"), *(der(2, n) for n in NUMBERS))
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(32)))))
EC = der(0x30, der(2, b"\1"), der(4, bytes(range(32))), der(0xA0, der(6, b"\x2a\x86\x48\xce\x3d")))
OPENSSH = b"openssh-key-v1\0" + b"".join(
    struct.pack(">I", 1) if part is None else struct.pack(">I", len(part)) + part for part in (b"none", b"none", b"", None, b"p" * 51, b"s" * 136)
)
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48")), der(3, b"\0" * 140))


def wrapped(data, width=64):
    text = base64.b64encode(data).decode()
    return "\n".join(text[i : i + width] for i in range(0, len(text), width))


def token(header, claims, signature="c2lnbmF0dXJl"):
    part = lambda x: base64.urlsafe_b64encode(x if isinstance(x, bytes) else json.dumps(x).encode()).decode().rstrip("=")
    return f"{part(header)}.{part(claims)}.{signature}"


def found(text, kind):
    return [text[a:b] for k, a, b in secret_spans(text) if k == kind]


def test_keys_are_found_whole_whatever_holds_them():
    for key in (RSA, PKCS8, EC, OPENSSH):
        for shown in (wrapped(key), wrapped(key, 10_000), key.hex()):
            for text in (shown, f"-----BEGIN PRIVATE KEY-----\n{shown}\n-----END PRIVATE KEY-----", f"é key: {shown} and more words"):
                assert found(text, "private_key") == [shown]


def test_what_does_not_parse_is_no_key():
    for data in (PUBLIC, RSA[:-1], der(0x30, der(2, b"\0")), OPENSSH[:-1], b"0" * 90):
        assert found(wrapped(data), "private_key") == []
    assert found("MIIE" + "A" * 200_000, "private_key") == []


def test_tokens_need_a_header_with_an_algorithm_and_claims():
    good = token({"alg": "HS256", "typ": "JWT"}, {"sub": "1"})
    assert found(f"Bearer {good}.", "signed_token") == [good]
    for bad in (token({"typ": "JWT"}, {"sub": "1"}), token({"alg": "HS256"}, b"{x"), token({"alg": "none"}, {"sub": "1"}, ""), "eyJhbGc.eyJh.abc"):
        assert found(bad, "signed_token") == []


def plain_forms(text):
    """Leftmost matches of each form, the short ones dropped afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assign, re.I | re.A, 2, 8), (r"AKIA[A-Z0-9]+", 0, 0, 16), (r"[0-9a-f]+", 0, 0, 32)]
    spans = [(m.start(), i, m.end()) for i, (rule, flags, g, n) in enumerate(rules) for m in re.finditer(rule, text, flags) if len(m[g]) >= n]
    return [(FORMS[i], start, end) for start, i, end in sorted(spans)]


def test_forms_equal_plain_matching():
    rng = random.Random(5)
    bits = ["secret=token", "password", ": ", " = ", "'", '"', "API_KEY", "apikey", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "ſecret=12345678", "é", "\n", "x", "Token=abcd"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 12)))
        assert [s for s in secret_spans(text) if s[0] in FORMS] == plain_forms(text), text


def test_column(spark):
    texts = [None, "", "a" * 300_000, "token = 12345678", "no secret here"]
    df = spark.createDataFrame(list(enumerate(texts)), "start int, text string").orderBy("start")
    got = [[tuple(s) for s in r[0]] for r in df.select(find_secrets("text")).collect()]
    assert got == [[], [], [("hex", 0, 300_000)], [("assign", 0, 16)], []]
    assert df.limit(0).select(find_secrets("text")).count() == 0
