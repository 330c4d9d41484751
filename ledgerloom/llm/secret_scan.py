"""Find secrets in texts: by their look, and by decoding what may be a key or a signed token.

Patterns alone find assigned values, access key ids and long hexadecimal strings.  Keys and
tokens are reported only where decoding confirms them: a DER private key whose nested
lengths all fit, an OpenSSH private key whose length-prefixed fields fill it, a signed token
whose header names an algorithm.  Random base64 or hexadecimal text passes none of these.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrow_parts import text_parts

# The order of kinds that start at the same character.
KINDS = ["assign", "access", "hex", "key", "token"]
SPANS = "array<struct<kind: string, start: long, end: long>>"

ASSIGNED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 8
ACCESS_ID = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"

# A DER sequence starts with byte 0x30: "M" and one of "A" to "P" in base64.  Encoded keys may
# be broken into lines, also where a line end is written as \n.
BASE64_KEY = (
    r"(?:(?<=\\n)|(?<![A-Za-z0-9+/=]))(?:M[A-P]|b3BlbnNzaC1r)[A-Za-z0-9+/]{14,}"
    r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/]+)*={0,2}"
)
HEX_KEY = r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b|6F70656E7373682D6B)[0-9A-Fa-f]{40,}"
SIGNED_TOKEN = r"(?<![A-Za-z0-9_.-])e[w-z][A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"

OPENSSH_MAGIC = b"openssh-key-v1\0"
# DER tags.
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
# Object ids of password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
PASSWORD_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
SIGNATURE_BYTES = 16


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``: the kind, start and end (in code points, end excluded) of each secret.

    Spans are ordered by start, then as in KINDS; kinds may overlap.  A null or empty text has
    none; a text of any length is searched whole.  Rows are kept one for one, repeated and null
    doc_ids included, and other columns are left out.
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_scan, f"doc_id long, spans {SPANS}")


@dataclass(frozen=True)
class _Rule:
    kind: str
    pattern: re.Pattern
    # What every text with a match holds, for a quick look at whole columns.
    hint: str
    # End of the secret within the match, or None if the match is no secret.
    end: Callable[[re.Match], int | None]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    of_span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for rows, texts in text_parts(batches):
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for rule in RULES:
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint)).to_pylist():
                spans[i] += _matches(rule, texts[i].as_py())
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(one)] for one in spans]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(found, pa.list_(of_span))], ["doc_id", "spans"]
        )


def _matches(rule: _Rule, text: str) -> Iterator[tuple[int, int, int]]:
    for match in rule.pattern.finditer(text):
        end = rule.end(match)
        if end is not None:
            yield match.start(), KINDS.index(rule.kind), end


def _assigned(match: re.Match) -> int | None:
    return match.end() if len(match[1]) >= ASSIGNED_CHARS else None


def _base64_key(match: re.Match) -> int | None:
    """End of the characters that encode the key; text right after it may look like more of them."""
    places = [m.start() for m in re.finditer(r"(?<!\\)[A-Za-z0-9+/]", match[0])]
    letters = "".join(match[0][i] for i in places)
    data = base64.b64decode(letters[: len(letters) // 4 * 4] + _padded(letters[len(letters) // 4 * 4 :]))
    size = private_key_bytes(data)
    if size is None:
        return None
    end = places[-(-size * 4 // 3) - 1] + 1
    padding = re.compile("={0,2}").match(match[0], end)
    return match.start() + padding.end()


def _padded(rest: str) -> str:
    return "" if len(rest) < 2 else rest + "=" * (4 - len(rest))


def _hex_key(match: re.Match) -> int | None:
    digits = match[0]
    size = private_key_bytes(bytes.fromhex(digits[: len(digits) // 2 * 2]))
    return None if size is None else match.start() + 2 * size


def private_key_bytes(data: bytes) -> int | None:
    """Length of the private key that ``data`` starts with, or None if it starts with none."""
    if data.startswith(OPENSSH_MAGIC):
        return _openssh_bytes(data)
    size = _der_end(data, 0, len(data))
    if size is None:
        return None
    parts = _der_parts(data[:size])
    if parts is None:
        return None
    tags = [tag for tag, _ in parts]
    version = parts[0][1] if tags[:1] == [INTEGER] else None
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and version in (b"\0", b"\1"):  # PKCS #8
        return size if _algorithm(parts[1][1]) else None
    if tags == [SEQUENCE, OCTETS]:  # PKCS #8, encrypted
        return size if _algorithm(parts[0][1]).startswith(PASSWORD_CIPHERS) else None
    if tags[:9] == [INTEGER] * 9 and version in (b"\0", b"\1"):  # RSA
        return size
    if tags == [INTEGER] * 6 and version == b"\0":  # DSA
        return size
    if tags[:2] == [INTEGER, OCTETS] and version == b"\1" and len(parts[1][1]) >= 20:  # elliptic curve
        return size
    return None


def _algorithm(content: bytes) -> bytes:
    """The object id that an algorithm's description starts with, or nothing."""
    parts = _der_split(content)
    return parts[0][1] if parts and parts[0][0] == OBJECT_ID else b""


def _der_header(data: bytes, start: int) -> tuple[int, int] | None:
    """(start, end) of the content of the DER value at ``start``, wherever its end may lie."""
    if start + 2 > len(data):
        return None
    size, first = data[start + 1], start + 2
    if size >= 0x80:
        n = size - 0x80
        digits = data[first : first + n]
        # DER wants the shortest way to write a length.
        if not 1 <= n <= 4 or len(digits) < n or digits[0] == 0 or n == 1 and digits[0] < 0x80:
            return None
        size, first = int.from_bytes(digits, "big"), first + n
    return first, first + size


def _der_end(data: bytes, start: int, limit: int) -> int | None:
    found = _der_header(data, start)
    return found[1] if found and found[1] <= limit else None


def _der_split(content: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the values that fill ``content`` exactly."""
    parts, at = [], 0
    while at < len(content):
        found = _der_header(content, at)
        if found is None or found[1] > len(content):
            return None
        parts.append((content[at], content[found[0] : found[1]]))
        at = found[1]
    return parts


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """The values inside the sequence ``data``; None unless nested sequences are filled exactly too."""
    if data[:1] != bytes([SEQUENCE]):
        return None
    parts = _der_split(data[_der_header(data, 0)[0] :])
    if not parts or any(tag == SEQUENCE and _der_split(content) is None for tag, content in parts):
        return None
    return parts


def _openssh_bytes(data: bytes) -> int | None:
    """Cipher, key derivation and its options, the number of keys, public keys, private part."""
    at = len(OPENSSH_MAGIC)

    def field() -> bytes | None:
        nonlocal at
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        return data[at - size : at] if at <= len(data) else None

    names = [field(), field(), field()]
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    if None in names or not names[0].isascii() or not 1 <= keys <= 16:
        return None
    fields = [field() for _ in range(keys + 1)]
    return None if None in fields or not fields[-1] else at


def _signed_token(match: re.Match) -> int | None:
    header, payload, signature = match[0].split(".")
    try:
        fields = json.loads(_from_url(header))
        named = isinstance(fields, dict) and isinstance(fields.get("alg"), str)
        signed = len(_from_url(signature)) >= SIGNATURE_BYTES and _from_url(payload)
    except (ValueError, RecursionError):
        return None
    return match.end() if named and signed else None


def _from_url(text: str) -> bytes:
    if len(text) % 4 == 1:
        raise binascii.Error("one character left over")
    return base64.urlsafe_b64decode(text + "=" * (-len(text) % 4))


RULES = [
    _Rule("assign", re.compile(ASSIGNED, re.IGNORECASE | re.ASCII), f"(?i){ASSIGNED}", _assigned),
    _Rule("access", re.compile(ACCESS_ID), ACCESS_ID, re.Match.end),
    _Rule("hex", re.compile(LONG_HEX), LONG_HEX, re.Match.end),
    _Rule("key", re.compile(BASE64_KEY), r"(M[A-P]|b3BlbnNzaC1r)[A-Za-z0-9+/]{14}", _base64_key),
    _Rule("key", re.compile(HEX_KEY), r"(30|6[fF]70656[eE]7373682[dD]6[bB])[0-9A-Fa-f]{40}", _hex_key),
    _Rule("token", re.compile(SIGNED_TOKEN), r"e[w-z][A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.", _signed_token),
]
