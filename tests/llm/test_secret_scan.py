"""Secrets in texts.  All keys, tokens and passwords here are made up for the test."""

import base64
import json
import random
import re

from ledgerloom.llm.secret_scan import find_secrets

BYTES = random.Random(3).randbytes


def der(tag, content):
    size = len(content)
    digits = size.to_bytes((size.bit_length() + 7) // 8 or 1, "big")
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([128 + len(digits)]) + digits) + content


def integer(size):
    return der(2, b"\1" + BYTES(size - 1))


RSA = der(0x30, der(2, b"\0") + b"".join(map(integer, (128, 3, 128, 64, 64, 64, 64, 64))))
ALGORITHM = der(0x30, der(6, bytes.fromhex("2a864886f70d010101")) + b"\5\0")
WRAPPED = der(0x30, der(2, b"\0") + ALGORITHM + der(4, RSA))
CURVE = der(0x30, der(2, b"\1") + der(4, BYTES(32)) + der(0xA0, der(6, bytes.fromhex("2a8648ce3d030107"))))
PUBLIC = der(0x30, ALGORITHM + der(3, b"\0" + der(0x30, integer(128) + integer(3))))


def field(content):
    return len(content).to_bytes(4, "big") + content


OPENSSH = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(BYTES(51)) + field(BYTES(136))


def token(header, signature=32):
    parts = (json.dumps(header).encode(), b'{"sub":"someone"}', BYTES(signature))
    return ".".join(base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


def in_lines(data, end="\n", width=64):
    text = base64.b64encode(data).decode()
    return end.join(text[i : i + width] for i in range(0, len(text), width))


def spans_of(spark, texts):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, spans int")
    return {row.doc_id: [tuple(span) for span in row.spans] for row in find_secrets(docs).collect()}


def test_decoded_keys_and_tokens_are_found_where_they_stand(spark):
    secrets = [
        *((kind, in_lines(key)) for kind, key in [("key", RSA), ("key", WRAPPED), ("key", CURVE), ("key", OPENSSH)]),
        ("key", in_lines(RSA, "\r\n")),
        ("key", in_lines(WRAPPED, "\\n")),
        ("key", base64.b64encode(CURVE).decode()),
        ("key", CURVE.hex().upper()),
        ("token", token({"alg": "HS256", "typ": "JWT"})),
    ]
    texts = [f"Ünd 😀 {secret}\nthen more words" for _, secret in secrets]
    texts += [f"-----BEGIN PRIVATE KEY-----\\n{secrets[5][1]}\\n-----END PRIVATE KEY-----"]
    secrets += [secrets[5]]
    found = spans_of(spark, texts)
    for i, ((kind, secret), text) in enumerate(zip(secrets, texts)):
        start = text.index(secret)
        assert found[i] == [(kind, start, start + len(secret))], i


def test_what_only_looks_encoded_is_left_alone(spark):
    noise = base64.b64encode(b"0" + BYTES(400)).decode()
    cut = base64.b64encode(RSA[:-40]).decode()
    texts = [noise, cut, in_lines(PUBLIC), token({"typ": "JWT"}), token({"alg": "HS256"}, 2)]
    texts += ["MAINTENANCEWINDOWSANDDOORS", "M" + "A" * 5000, "30AA" * 20, "eyJh.eyJh.x", RSA.hex().upper()[:-2]]
    assert spans_of(spark, texts) == {i: [] for i in range(len(texts))}


def plainly(text):
    """Matches of the patterns, with those too short dropped afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(["assign", "access", "hex"][kind], start, end) for start, kind, end in sorted(out)]


def test_patterns_equal_a_plain_search(spark):
    draw = random.Random(4)
    pieces = ["token", "Api_Key", "paſſword", "password", " = ", ":", '"', "'", "AKIA", "ABCDEFGH12345678", "f00d" * 8]
    pieces += ["0", "short", "longer-value", "\n", " ", "é", "=", "secret"]
    texts = ["".join(draw.choices(pieces, k=12)) for _ in range(400)] + ["x y " * 200_000 + "token=abcdefgh1"]
    assert spans_of(spark, texts) == {i: plainly(text) for i, text in enumerate(texts)}


def test_nulls_repeats_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "token: 12345678"), (1, None), (1, ""), (1, "")]
    assert sorted(len(row.spans) for row in find_secrets(spark.createDataFrame(rows, schema)).collect()) == [0, 0, 0, 1]
    assert find_secrets(spark.createDataFrame([], schema)).collect() == []
