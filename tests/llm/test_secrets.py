"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import base64
import hashlib
import random
import zlib

from studydock.llm import jobs, secrets
from studydock.llm.secrets import BASE_RULES, find_secrets, redact_secrets
from tests.llm import plain
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_text_df,
    generate_text,
    with_clashing_columns,
)


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base]
        for exponent in reversed(range(length))
    )


def make_fake_token(prefix: str) -> str:
    body = "MadeUpForTests" + "X" * 16
    return (
        f"{prefix}_{body}{encode_base_n(zlib.crc32(body.encode()), secrets.BASE62, 6)}"
    )


def make_fake_wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(data + checksum), secrets.BASE58, 111)


def run_secret_scan(spark, texts, **options) -> list[tuple]:
    documents_df = with_clashing_columns(make_text_df(spark, enumerate(texts)))
    results = collect_by_id(
        find_secrets(documents_df, **options), "secrets", "redacted_text"
    )
    return [results[doc_id] for doc_id in range(len(texts))]


def test_job_matches_per_pattern_scan(spark, medium_data, corpus):
    expected = {}
    for doc_id, text in corpus.items():
        spans = plain.base_secrets(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert collect_by_id(jobs.secret_findings(spark, medium_data)) == expected


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    fragments = (
        "token|PassWord|passwd|API_key|apikey|ſecret|to\u212aen|AKIA|akia".split("|")
    )
    fragments += ["0123456789ab", "ABCDEFGH", *"==: '\"é\nx\U0001f600"]
    random_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "f" * 100_000,
        "AKIA" * 9000,
        generate_text(1, 100_000) + " token=made-up",
    ]
    actual = [spans for spans, _ in run_secret_scan(spark, texts, rules=BASE_RULES)]
    assert actual == list(map(plain.base_secrets, texts))
    assert {span.kind for spans in actual[:300] for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_ignores_keys_with_invalid_checksums(spark):
    keys = {
        "github": make_fake_token("ghp"),
        "npm": make_fake_token("npm"),
        "wallet": make_fake_wallet_key(),
    }
    corrupted_keys = [key[:20] + "Z" + key[21:] for key in keys.values()]
    actual = run_secret_scan(
        spark, [f"é {key}." for key in (*keys.values(), *corrupted_keys)]
    )
    assert actual == [
        *(([(kind, 2, 2 + len(key))], "é [REDACTED].") for kind, key in keys.items()),
        *(([], f"é {key}.") for key in corrupted_keys),
    ]


def test_tokens_without_checksums_are_detected_by_format(spark):
    def make_fake_jwt(header: bytes) -> str:
        parts = (header, b'{"sub":"nobody"}', b"made up for the tests")
        return ".".join(
            base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
        )

    filler = "MadeUp".ljust(24, "X")
    keys = {
        "jwt": make_fake_jwt(b'{"alg":"HS256"}'),
        "gitlab": f"glpat-{filler}",
        "google": f"AIza{filler}".ljust(39, "X"),
        "slack": f"xoxb-{'0' * 11}-{filler}",
        "stripe": f"sk_live_{filler}",
    }
    non_secrets = [
        make_fake_jwt(b'{"other":1}'),
        "eyJ" * 200_000,
        *(key[:-14] for key in keys.values()),
        *(f"word{key}" for key in keys.values()),
    ]
    assert run_secret_scan(
        spark, [f"é {key}." for key in (*keys.values(), *non_secrets)]
    ) == [
        *(([(kind, 2, 2 + len(key))], "é [REDACTED].") for kind, key in keys.items()),
        *(([], f"é {key}.") for key in non_secrets),
    ]


def test_bech32_checksum_against_spec_examples():
    assert secrets.has_bech32_checksum("A12UEL5L")
    assert secrets.has_bech32_checksum("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not secrets.has_bech32_checksum("A12UEL5M")


def test_redaction_masks_values_and_preserves_rows_and_schema(spark):
    pem_label = "PRIVATE KEY-----"
    cases = {
        f"token = '{'ab' * 15}' and token=short": "token = '[REDACTED]' and token=short",
        f"-----BEGIN {pem_label}\nbWFkZSB1cA==\n-----END {pem_label}!": "[REDACTED]!",
        "ftp://nobody:made-up@host.example/": "ftp://nobody:[REDACTED]@host.example/",
    }
    text_df = make_text_df(
        spark, [(None, text) for text in [*cases, *cases, None, "clean"]]
    )
    documents_df = with_clashing_columns(text_df.selectExpr("*", "-1L AS n_chars"))
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [(len(text), text) for text in cases.values()] * 2 + [
        (-1, None),
        (-1, "clean"),
    ]
    assert sorted(
        map(tuple, redacted_df.select("n_chars", "text").collect()), key=str
    ) == sorted(expected, key=str)
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    assert redact_secrets(documents_df.limit(0)).collect() == []
