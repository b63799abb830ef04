"""Secret scanning: an Aho-Corasick keyword prefilter finds candidates, which regexes and checksums then validate."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from routebasket.llm.documents import map_texts

SLICE_BYTES = 4 << 20
SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
    ]
)
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long>>"

# Alphabets of three standard encodings, and the Bech32 checksum generator.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def crc32_holds(token: str) -> bool:
    """Check that the last six characters are the base-62 CRC-32 of the payload between the prefix and them."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _number(body[-6:], BASE62)


def base58_check_holds(key: str) -> bool:
    number = _number(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def bech32_holds(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in (
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ):
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def luhn_holds(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def mod97_holds(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: ASCII-only regex, tried only at trigger positions. The secret is its ``value`` group, or the
            full match if it has no such group.
        keywords: lowercase triggers, matched case-insensitively. Every match starts with one.
        run_of: character set for rules without keywords; ``min_chars`` consecutive such characters are the trigger.
        min_chars, checksum: validation checks for the secret. A match that fails them still consumes its text.
            A space-separated value may extend into the next word, so it is retried without its trailing groups.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    run_of: str = ""
    min_chars: int = 1
    checksum: Callable[[str], bool] | None = None

    def confirmed(self, match: re.Match | None) -> re.Match | None:
        """Return the match if valid, otherwise the longest valid match ending at a space in its value, or None."""
        while match:
            group = _value_group(match)
            if len(match[group]) >= self.min_chars and (
                not self.checksum or self.checksum(match[group])
            ):
                return match
            last_space = match.string.rfind(" ", *match.span(group))
            match = (
                match.re.match(match.string, match.start(), last_space)
                if last_space >= 0
                else None
            )
        return None


def _value_group(match: re.Match) -> int:
    return match.re.groupindex.get("value", 0)


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("akia",), min_chars=20),
    SecretRule("hex", r"[0-9a-f]+", run_of="0123456789abcdef", min_chars=24),
    SecretRule(
        "service_token",
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        checksum=crc32_holds,
    ),
    SecretRule(
        "wallet_key",
        rf"[xyz]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        checksum=base58_check_holds,
    ),
    SecretRule(
        "age_key",
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        ("age-secret-key-1",),
        checksum=bech32_holds,
    ),
    SecretRule(
        "card",
        r"(?i:card)\D{1,16}(?P<value>\d(?:[ -]?\d){12,18})\b",
        ("card",),
        checksum=luhn_holds,
    ),
    SecretRule(
        "iban",
        r"(?i:iban)\W{1,4}(?P<value>[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30})\b",
        ("iban",),
        checksum=mod97_holds,
    ),
)


class SecretScanner:
    """Finds and redacts secrets using a precompiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = tuple(rules)
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automaton = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_indices = [
                rule_idx
                for rule_idx, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self.automaton.add_word(keyword, (len(keyword), rule_indices))
        self.automaton.make_automaton()
        self.runs = [
            (
                rule_idx,
                bytes(chr(byte) in rule.run_of for byte in range(256)),
                b"\1" * rule.min_chars,
            )
            for rule_idx, rule in enumerate(rules)
            if rule.run_of
        ]

    def triggers(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(position, rule index)`` for each position where a rule may match."""
        # Encode as one byte per code point so that byte offsets equal offsets in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self.automaton):
            for last_pos, (length, rule_indices) in self.automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_pos + 1 - length, rule_idx) for rule_idx in rule_indices
                )
        for rule_idx, translation_table, min_run in self.runs:
            char_mask = ascii_bytes.translate(translation_table) + b"\0"
            end = 0
            while (start := char_mask.find(min_run, end)) >= 0:
                yield start, rule_idx
                end = char_mask.find(b"\0", start)

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        findings = []
        consumed_until = [0] * len(self.rules)
        for start, rule_idx in sorted(self.triggers(text)):
            if start < consumed_until[rule_idx] or not (
                match := self.patterns[rule_idx].match(text, start)
            ):
                continue
            if secret := self.rules[rule_idx].confirmed(match):
                findings.append(
                    (
                        self.rules[rule_idx].kind,
                        start,
                        secret.end(),
                        secret.start(_value_group(secret)),
                    )
                )
            consumed_until[rule_idx] = (secret or match).end()
        return findings

    def redacted(self, text: str, mask: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, value_start in self.spans(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``value_start`` of each finding in ``text``.

    Offsets are in code points, end exclusive. Findings of the same kind are leftmost, non-overlapping matches.
    All findings are sorted by start offset, then by rule order. No shuffle is required.

    Each row is scanned in full and independently, so ids and duplicate rows have no effect. Null or empty text has
    no findings. Other columns pass through, except that an existing ``secrets`` column is overwritten.
    """
    scanner = SecretScanner(rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()],
            pa.list_(SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "secrets", map_texts(col("text"), scan, SPANS_TYPE, SLICE_BYTES)
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share one mask, and null text stays null."""
    scanner = SecretScanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redacted(text, mask) for text in texts.to_pylist()], pa.string()
        )

    text = col("text")
    return docs.withColumn(
        "text", when(text.isNotNull(), map_texts(text, redact, "string", SLICE_BYTES))
    )
