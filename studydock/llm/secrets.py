"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's pattern is tried
only where one of its keywords starts. Formats that include a checksum are validated against it to
filter out false positives.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.llm.batches import with_text_columns

PLACEHOLDER = "[REDACTED]"

# Alphabets of the checksummed encodings, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Rule(NamedTuple):
    """A secret detection rule. Every pattern match starts with a keyword (case-insensitive).

    Keywords must be ASCII, and none may be a substring of another in the same rule. Secrets with no
    fixed prefix are detected by character class: keywords are matched against a copy of the text
    with every character in `alphabet` mapped to the alphabet's first character. If the pattern has
    a group named `value`, only that group is validated and redacted.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool
    alphabet: str = ""


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    return _number(token[-6:], BASE62) == zlib.crc32(
        token.partition("_")[2][:-6].encode()
    )


def has_base58_checksum(key: str) -> bool:
    """Check that the decoded key ends with the first four bytes of its payload's double SHA-256."""
    number = _number(key, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_checksum(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    values = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for value in [*values, *map(BECH32.index, data)]:
        top = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (top >> bit & 1)
    return checksum == 1


def has_signing_header(token: str) -> bool:
    """Check that the decoded JWT header looks like a JSON object with an `alg` field."""
    header = token.partition(".")[0]
    decoded = b"" if len(header) % 4 == 1 else base64.urlsafe_b64decode(header + "==")
    return b'"alg"' in decoded and decoded.rstrip().endswith(b"}")


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24, alphabet="0123456789abcdef"),
)

# The published formats of some widely used tokens and keys.
RULES = (
    *BASE_RULES,
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36,251}\b",
        is_valid=has_crc32_suffix,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}\b", is_valid=has_crc32_suffix),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{BASE58}]{{107}}\b",
        is_valid=has_base58_checksum,
    ),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        is_valid=has_bech32_checksum,
    ),
    Rule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w\s+/=:,\\]|-(?!--))++"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}+",
        is_valid=has_signing_header,
    ),
    Rule("gitlab", ("glpat-",), r"\bglpat-[\w-]{20,}+(?:\.[0-9a-z]++)*+"),
    Rule("google", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    Rule(
        "slack", ("xoxb-", "xoxp-"), r"\bxox[bp]-(?:[0-9]{8,14}-){1,3}[A-Za-z0-9]{24,}+"
    ),
    Rule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}+"),
    Rule("url", ("://",), r"://[\w.%+-]{1,128}:(?P<value>[\w.%+!$&*=~-]{3,256})@"),
)

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"secrets": pa.list_(_SPAN), "redacted_text": pa.string()})


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets` and `redacted_text` columns, replacing existing columns with those names.

    `secrets` lists (kind, start, end) as code point offsets, end exclusive, sorted by start and
    then rule order. Matches of one rule are leftmost and non-overlapping, and a match rejected as
    too short or invalid still consumes its span. Matches of different rules may overlap.

    Each row is scanned independently and in full. Null text has no secrets and stays null.
    """
    scanned = with_text_columns(
        documents, "text", partial(_scan, rules=tuple(rules)), _FINDINGS_SCHEMA
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def redact_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret that `find_secrets` detects in `text` with PLACEHOLDER.

    All rows and columns are preserved. If present, `n_chars` is recomputed for redacted rows.
    """
    scanned = find_secrets(documents.select("text", F.struct("*").alias("row")), rules)
    redacted = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in documents.columns:
        length = F.length("redacted_text").cast(documents.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", length)
    row = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("row"))
    return scanned.select(row.alias("row")).select("row.*")


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        alphabets = dict.fromkeys(rule.alphabet for rule in rules)
        self._views = [
            (self._folding(alphabet), self._automaton(alphabet))
            for alphabet in alphabets
        ]

    def matches(self, text: str) -> list[tuple[str, re.Match]]:
        """Return (kind, match) for each secret, sorted by start offset and rule order."""
        last_match_ends = [0] * len(self._rules)
        findings = {}
        for start, rule_index in self._hits(text):
            if start >= last_match_ends[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                rule, last_match_ends[rule_index] = self._rules[rule_index], match.end()
                value = text[slice(*_value_span(match))]
                if len(value) >= rule.min_length and rule.is_valid(value):
                    findings[start, rule_index] = (rule.kind, match)
        return [findings[key] for key in sorted(findings)]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each keyword hit, in text order within each rule."""
        # Encode one byte per code point so offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for translation_table, automaton in self._views:
            for end_index, (length, rule_indices) in automaton.iter(
                ascii_bytes.translate(translation_table).decode()
            ):
                yield from (
                    (end_index + 1 - length, rule_index) for rule_index in rule_indices
                )

    @staticmethod
    def _folding(alphabet: str) -> bytes:
        if not alphabet:
            return bytes(range(256)).lower()
        return bytes.maketrans(alphabet.encode(), alphabet[0].encode() * len(alphabet))

    def _automaton(self, alphabet: str) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(self._rules):
            for keyword in map(
                str.lower, rule.keywords if rule.alphabet == alphabet else ()
            ):
                _, rule_indices = automaton.get(keyword, (0, ()))
                automaton.add_word(keyword, (len(keyword), (*rule_indices, rule_index)))
        automaton.make_automaton()
        return automaton


def _scan(texts: list[bytes], rules: Sequence[Rule]) -> list[list]:
    scanner = _Scanner(rules)
    secrets = []
    redacted = []
    for data in texts:
        text = data.decode(errors="replace")
        findings = scanner.matches(text)
        secrets.append([(kind, *match.span()) for kind, match in findings])
        redacted.append(
            _redact_spans(text, [_value_span(match) for _, match in findings])
            if findings
            else None
        )
    return [secrets, redacted]


def _value_span(match: re.Match) -> tuple[int, int]:
    return match.span("value" if "value" in match.re.groupindex else 0)


def _redact_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Merge overlapping spans and replace each merged span with one placeholder."""
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
