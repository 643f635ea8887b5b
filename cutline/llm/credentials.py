"""Secret detection using an Aho-Corasick keyword scan, an anchored regex at each hit, and checksum validation."""

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cutline.llm.corpus import text_or_empty

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# Keyword matching is case-insensitive and maps every hex digit to "0", so a run of hex digits can also be a keyword.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)
_SCAN_CHUNK_SIZE = 2**16
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Bech32 alphabet and generator, as defined in BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret. Any match that passes `accepts` must start with one of the keywords."""

    kind: str
    keywords: Sequence[str]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def ends_with_crc32(match: re.Match) -> bool:
    """Return True if the second capture group is the base62-encoded CRC-32 of the first."""
    checksum = sum(
        _BASE62.index(digit) * 62**exponent
        for exponent, digit in enumerate(reversed(match[2]))
    )
    return checksum == zlib.crc32(match[1].encode())


def is_bech32(match: re.Match) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, digits),
    ]
    remainder = 1
    for value in values:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule(
        "hex", ("0" * 32,), r"(?<![0-9a-f])[0-9a-f]+", lambda match: len(match[0]) >= 32
    ),
)
FORMAT_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b",
        ends_with_crc32,
    ),
    SecretRule(
        "npm_token",
        ("npm_",),
        r"\bnpm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b",
        ends_with_crc32,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        is_bech32,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(self.folded, rule.keywords):
                self.automaton.add_word(
                    keyword,
                    [*self.automaton.get(keyword, []), (len(keyword), rule_index)],
                )
        self.automaton.make_automaton()
        self.longest = max(map(len, self.automaton.keys()))

    @staticmethod
    def folded(text: str) -> str:
        """Normalize text for keyword matching, emitting one ASCII character per code point to preserve offsets."""
        return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield `(start, rule_index)` for each keyword hit in order, sorting one chunk at a time to limit memory."""
        normalized = self.folded(text)
        for offset in range(0, len(text), _SCAN_CHUNK_SIZE):
            matches = self.automaton.iter(
                normalized[offset : offset + _SCAN_CHUNK_SIZE + self.longest]
            )
            hits = sorted(
                (offset + end_index + 1 - length, rule_index)
                for end_index, entries in matches
                for length, rule_index in entries
            )
            yield from (hit for hit in hits if hit[0] < offset + _SCAN_CHUNK_SIZE)

    def scan(self, text: str) -> Iterator[tuple[str, int, int]]:
        resume_offsets = [0] * len(self.rules)
        for start, rule_index in self._hits(text):
            if start >= resume_offsets[rule_index] and (
                match := self.patterns[rule_index].match(text, start)
            ):
                resume_offsets[rule_index] = match.end()
                if self.rules[rule_index].accepts(match):
                    yield self.rules[rule_index].kind, start, match.end()


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column with all spans detected in `text`, sorted by start offset and then rule order.

    Matches of the same kind are leftmost and non-overlapping, and a rejected match is not rescanned; spans of
    different kinds may overlap. Null and empty texts get an empty array. All rows are preserved, including duplicates
    and rows with a null id, and an existing `secrets` column is overwritten. Empty input returns no rows. Use
    `spans.redact` to mask the detected spans.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [list(scanner.scan(text.as_py())) for text in texts], _SPANS_TYPE
            )

    return docs.withColumn(
        "secrets",
        arrow_udf(scan_batches, from_arrow_type(_SPANS_TYPE))(text_or_empty()),
    )
