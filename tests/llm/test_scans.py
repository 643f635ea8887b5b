"""Tests for secret and PII detection. All credentials, addresses and numbers are fake or published test values."""

import random
import re
import string
import zlib

from pyspark.sql.functions import col

from cutline.llm import queries
from cutline.llm.credentials import find_secrets, is_bech32
from cutline.llm.personal_data import find_personal_data
from cutline.llm.spans import redact
from tests.llm.corpora import INVALID_ID_ROWS, documents, sha256, read_rows
from tests.support import index_by_key, records


def extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match[0])]


def is_card(match):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_scan(text, patterns):
    matches = (
        (kind, match)
        for kind, (pattern, _) in patterns.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if patterns[kind][1](match)
    ]


def by_start(spans):
    return sorted(spans, key=lambda span: span[1])


def to_span_tuples(spans, kinds):
    return [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if span["kind"] in kinds
    ]


def generate_random_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]


def test_generic_secrets_match_reference_scan(spark):
    fragments = [
        "Token",
        "secre",
        "token=",
        "API_key: ",
        "passwd' = '",
        "ſecret=",
        "toKen=",
    ]
    fragments += [" ", "=", "😀", "é", "\n"]
    fragments += [
        "AKIA",
        "akia",
        "ABCDEF123456",
        "0123456789abcdef",
        "0123456789abcdef" * 2,
        "x",
        "short",
    ]
    texts = [
        *generate_random_texts(fragments),
        None,
        "",
        "word " * 200_000 + "password=lastofall",
        "f" * 50_000,
    ]
    rows = [*enumerate(texts, 1000), *INVALID_ID_ROWS]
    docs_df = documents(spark, rows)
    scanned_df = find_secrets(docs_df)
    actual = records(scanned_df)
    assert scanned_df.columns == docs_df.columns and len(actual) == len(rows)
    assert {
        span["kind"] for row in actual for span in row["secrets"]
    } == SECRET_PATTERNS.keys()
    for row in actual:
        assert to_span_tuples(row["secrets"], SECRET_PATTERNS) == by_start(
            reference_scan(row["text"], SECRET_PATTERNS)
        )


def test_token_detection_requires_valid_checksum(spark):
    body = "MadeUpForThisTest0123456789xyz"
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = "".join(
        alphabet[zlib.crc32(body.encode()) // 62**exponent % 62]
        for exponent in range(5, -1, -1)
    )
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    expected = {
        f"use ghp_{body}{checksum}.": "use [github_token].",
        f"😀 npm_{body}{checksum}": "😀 [npm_token]",
        f"token=ghp_{body}{checksum} both": "[assign] both",
        f"{age_key}\n": "[age_key]\n",
        "-----BEGIN EC PRIVATE KEY-----\nbm90IGEga2V5\n-----END EC PRIVATE KEY-----": "[private_key]",
    }
    expected |= {
        text: text
        for text in (f"ghp_{body[::-1]}{checksum}", age_key[:-1] + "Q", "", None)
    }
    redacted_df = find_secrets(documents(spark, enumerate(expected))).select(
        "text", redact(col("text"), col("secrets"))
    )
    assert dict(redacted_df.collect()) == expected
    assert is_bech32(re.match(".*", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"))


def test_core_pii_matches_reference_scan(spark):
    fragments = [
        "ann",
        "@",
        "@mail.example",
        ".",
        "_",
        "+",
        "-",
        " ",
        "😀",
        "(",
        ")",
        "1",
        "25",
        "256",
        "000",
    ]
    fragments += [
        " order ",
        "10.0.",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (555) 010",
        "\n",
    ]
    texts = [
        *generate_random_texts(fragments),
        None,
        "",
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "é x@y.example, " * 700,
    ]
    rows = [*enumerate(texts, 1000), *INVALID_ID_ROWS]
    docs_df = documents(spark, rows)
    scanned_df = find_personal_data(docs_df.repartition(3))
    actual = records(scanned_df)
    assert scanned_df.columns == docs_df.columns and len(actual) == len(rows)
    assert {
        span["kind"] for row in actual for span in row["personal_data"]
    } >= PII_PATTERNS.keys()
    for row in actual:
        assert to_span_tuples(row["personal_data"], PII_PATTERNS) == reference_scan(
            row["text"], PII_PATTERNS
        )


def test_validators_filter_matches_and_context_words_adjust_scores(spark):
    expected = {
        "4111111111111111": [("card", 0.7)],
        "my VISA is 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the serial": [("card", 0.5)],
        "card" + " x" * 30 + " 4111111111111111": [("card", 0.7)],
        "card 4111111111111112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": [("iban", 1.0)],
        "IBAN BE68 5390 0754 7034 EUR": [("iban", 1.0)],
        "bank GB83 WEST 1234 5698 7654 32": [],
        "SSN: 078-05-1120": [("ssn", 0.5)],
        "part 078-05-1120": [],
        "SSN: 666-05-1120": [],
        "call (555) 010-0199": [("local_phone", 0.5)],
        "a" * 300_000 + " @": [],
    }
    actual = records(find_personal_data(documents(spark, enumerate(expected))))
    assert {
        row["text"]: [(s["kind"], s["score"]) for s in row["personal_data"]]
        for row in actual
    } == expected


def test_empty_tables_have_no_findings(spark):
    assert (
        find_secrets(documents(spark, [])).count()
        == find_personal_data(documents(spark, [])).count()
        == 0
    )


def test_report_span_counts_and_hashes_match_reference_scan(spark, medium_data):
    texts = dict(read_rows(medium_data, "documents", "doc_id", "text"))
    scans = [
        (queries.secret_scan, SECRET_PATTERNS, by_start),
        (queries.personal_data_scan, PII_PATTERNS, list),
    ]
    for query, patterns, order_spans in scans:
        report = index_by_key(query(spark, medium_data), "doc_id")
        assert report.keys() == texts.keys()
        for doc_id, row in report.items():
            spans = [
                ":".join(map(str, span))
                for span in order_spans(reference_scan(texts[doc_id], patterns))
            ]
            assert row["base_sha256"] == sha256(",".join(spans)) and set(spans) <= set(
                row["spans"].split(",")
            )
            assert all(
                row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
                for kind in patterns
            )
