"""Detect credentials in text, in three stages of increasing cost.

1. A single Aho-Corasick pass finds the keyword prefixes of all secret kinds.
2. The kind's regular expression is matched anchored at each hit. It never searches the full text.
3. Each match must pass the kind's validator: a checksum if the format has one, otherwise a length check.

The scan is a single map over the rows and requires no shuffle.
"""

import itertools
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from sectorscope.llm import checksums
from sectorscope.llm.batches import map_slices, text_of


class SecretKind(NamedTuple):
    """A detection rule for one kind of secret.

    Every valid match of the ASCII `pattern` must begin with a keyword, and no keyword may contain another.
    Keywords are case-insensitive, and a digit in a keyword matches any digit.
    """

    name: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool]


def _has_long_value(assignment: str) -> bool:
    return len(re.split("[:=]", assignment, maxsplit=1)[1].lstrip(" \"'")) >= 8


# Secrets without a checksum, detected by pattern and length.
BASE_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        _has_long_value,
    ),
    SecretKind(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda candidate: len(candidate) >= 16
    ),
    SecretKind(
        "hex",
        tuple(map("".join, itertools.product("0abcdef", repeat=4))),
        r"[0-9a-f]+",
        lambda candidate: len(candidate) >= 32,
    ),
)

# Secrets whose published format includes a checksum, which filters out false positives.
CHECKSUMMED_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksums.has_crc32_suffix,
    ),
    SecretKind(
        "npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksums.has_crc32_suffix
    ),
    SecretKind(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        checksums.is_bech32,
    ),
    SecretKind(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{checksums.BASE58}]{{107}}\b",
        checksums.is_base58check,
    ),
    SecretKind(
        "card",
        ("0000",),
        r"\b[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b",
        checksums.has_luhn_digit,
    ),
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_NORMALISATION_TABLE = str.maketrans(
    string.ascii_uppercase + string.digits, string.ascii_lowercase + "0" * 10
)


def scan_secrets(
    documents: DataFrame,
    kinds: Sequence[SecretKind] = BASE_KINDS + CHECKSUMMED_KINDS,
    text_column: str = "text",
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end)` spans. Offsets are in code points and `end` is exclusive.

    Spans are sorted by start offset, then by the order of `kinds`. Matches of the same kind are
    leftmost and non-overlapping; a match that fails validation is dropped but still consumes its
    text. Spans of different kinds may overlap. Null or empty text has no spans, long text is not
    truncated, and duplicate rows are each scanned. An existing `secrets` column is overwritten.
    """
    scanner = _Scanner(kinds)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.spans, texts.to_pylist()), pa.list_(_SPAN_TYPE))

    spans = map_slices(
        text_of(text_column), scan_batch, "array<struct<kind:string,start:int,end:int>>"
    )
    return documents.withColumn("secrets", spans)


class _Scanner:
    def __init__(self, kinds: Sequence[SecretKind]):
        self._rules = [
            (kind.name, re.compile(kind.pattern), kind.is_valid) for kind in kinds
        ]
        self._automaton = ahocorasick.Automaton()
        for rule_index, kind in enumerate(kinds):
            for keyword in {
                keyword.translate(_NORMALISATION_TABLE) for keyword in kind.keywords
            }:
                self._automaton.add_word(
                    keyword,
                    (*self._automaton.get(keyword, ()), (rule_index, len(keyword))),
                )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Replace each non-ASCII code point with one "?" to preserve offsets and limit case folding to A-Z.
        ascii_text = text.encode("ascii", "replace").decode("ascii")
        resume_at = [0] * len(self._rules)
        matches = []
        for end_index, hits in self._automaton.iter(
            ascii_text.translate(_NORMALISATION_TABLE)
        ):
            for rule_index, length in hits:
                name, pattern, is_valid = self._rules[rule_index]
                start = end_index + 1 - length
                if start >= resume_at[rule_index] and (
                    match := pattern.match(ascii_text, start)
                ):
                    resume_at[rule_index] = match.end()
                    if is_valid(match[0]):
                        matches.append((start, rule_index, name, match.end()))
        return [(name, start, end) for start, _, name, end in sorted(matches)]
