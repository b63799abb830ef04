"""Tests for secret scanning and redaction. All credentials, keys and account numbers are fake."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from routebasket.llm.secrets import (
    BASE58,
    BASE62,
    RULES,
    SecretScanner,
    bech32_holds,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, sorted_rows

SCANNER = SecretScanner(RULES)
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [*"= : ' \" é 😀 \n x K".split(" "), " ", "token", "toKen", "SECRE"]
TEXT_FRAGMENTS += ["passwd", "apikey", "API_KEY", "AKIA", "akia"]


def brute_force(text):
    matches = [
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_fixed_width(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "token=", "0123456789ab", "12345678", "Password: "]
        ),
        max_size=14,
    )
)
def test_trigger_prefiltered_scan_matches_full_scan(fragments):
    assert [span[:3] for span in SCANNER.spans("".join(fragments))] == brute_force(
        "".join(fragments)
    )


def test_checksum_validation_rejects_false_positives():
    token_body = "MadeUpForTheTestOnly0123456789"
    key_bytes = bytes.fromhex("0488ade4") + bytes(74)
    key_bytes += hashlib.sha256(hashlib.sha256(key_bytes).digest()).digest()[:4]
    secrets = {
        "service_token": f"ghp_{token_body}{encode_fixed_width(zlib.crc32(token_body.encode()), BASE62, 6)}",
        "wallet_key": encode_fixed_width(int.from_bytes(key_bytes, "big"), BASE58, 111),
        "card": "Card no. 4111 1111 1111 1111",
        "iban": "IBAN: GB82 WEST 1234 5698 7654 32",
    }
    for kind, secret in secrets.items():
        assert [span[:3] for span in SCANNER.spans(f"é {secret}.")] == [
            (kind, 2, 2 + len(secret))
        ]
        assert SCANNER.spans(secret[:-1] + ("4" if secret[-1] == "3" else "3")) == []
    assert bech32_holds("A12UEL5L") and not bech32_holds("A12UEL5M")


def test_handles_edge_case_rows(spark):
    duplicate_row = (4, "😀 secret=" + "a" * 24)
    rows = [
        (1, None),
        (2, ""),
        (None, "token = abcde"),
        duplicate_row,
        duplicate_row,
        (5, "token " * 300_000 + "AKIA" + "X" * 16),
    ]
    scanned_df = scan_secrets(
        make_documents_df(spark, rows).withColumnRenamed("count", "secrets")
    )
    assert scanned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS[:-1],
        "secrets",
    ]
    result = [
        (row.doc_id, [span[:3] for span in row.secrets]) for row in scanned_df.collect()
    ]
    assert sorted_rows(result) == sorted_rows(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert (4, [("assign", 2, 33), ("hex", 9, 33)]) in result
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_redaction_masks_overlapping_matches_once(spark):
    rows = [(1, f'é token = "{"a1" * 20}" end'), (2, None), (3, "nothing")]
    redacted_rows = (
        redact_secrets(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(redacted_rows) == [(1, 'é token = "[SECRET]" end'), *rows[1:]]


def test_redacts_card_and_iban_numbers_regardless_of_trailing_text():
    # These are sample numbers, not real accounts.
    expected = {
        "card 4111 1111 1111 1111 12/30": "card # 12/30",
        "IBAN DE89 3704 0044 0532 0130 00 BIC TESTDEFF": "IBAN # BIC TESTDEFF",
        "IBAN DE89370400440532013000 IBAN DE89370400440532013000": "IBAN # IBAN #",
        "card 4111 1111 1111 1112 12/30": "card 4111 1111 1111 1112 12/30",
    }
    assert {
        text: SecretScanner(RULES).redacted(text, "#") for text in expected
    } == expected
