"""Detect credentials in text using regex rules and sliding-window Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowsieve.llm.texts import iter_texts

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
ENTROPY = "entropy"


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports capture ``group`` as a secret if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The span covers the group, or the entire match if ``whole_match`` is set.
    The pattern matches ASCII and must use syntax supported by both Python and RE2.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for runs of ``characters``: at least ``min_bits`` per character over a ``window``."""

    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", ASSIGNMENT, min_length=8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Base64 (standard and URL-safe), Base32/Base36 and hex. Most windows of random characters meet these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("A-Za-z0-9+/_-", window=24, min_bits=4.0),
    CharacterClass("A-Z0-9", window=20, min_bits=3.5),
    CharacterClass("0-9A-Fa-f", window=24, min_bits=3.1),
)

# High-entropy false positives: words and compound identifiers, plain numbers, UUIDs,
# integrity hashes, alphabet sequences and documentation placeholders.
ALLOW_LIST = (
    r"[A-Z]+",
    r"(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]?[0-9]{0,8}+)(?:[/_+-]|$))++",
    r"[0-9]+",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"sha(?:256|384|512)-.*",
    r"(?i:.*(?:abcdefgh|01234567|example|placeholder|xxxxxx).*)",
)


def find_secret_spans(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secrets in a text as ``kind, start, end`` spans. Offsets are in code points and ``end`` is exclusive.

    Every rule finding is reported. In addition, each sufficiently long run of a character class is a candidate whose
    overlapping high-entropy windows are merged into an ``entropy`` span, unless an existing span already covers it.
    Candidates that fully match an ``allow_list`` pattern are skipped, along with any candidates nested in them.

    Spans are sorted by start, then by rule order, with ``entropy`` last. Null and empty texts produce no spans.
    """
    spans_type = DataType.fromDDL(SPANS_SCHEMA)
    arrow_type = to_arrow_type(spans_type)
    prefilter_pattern = "|".join(
        detector.pattern for detector in (*rules, *char_classes)
    )

    @F.arrow_udf(spans_type)
    def find_secrets(column: pa.Array) -> pa.Array:
        # Prefilter with a single regex pass over the bytes, since many texts contain no candidates.
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(column.cast(pa.large_binary()), prefilter_pattern)
        )
        spans_by_row: list[list[tuple]] = [[]] * len(column)
        for row_index, row_text in zip(
            candidate_indices.to_pylist(),
            iter_texts(column.take(candidate_indices)),
            strict=True,
        ):
            spans_by_row[row_index] = _scan(row_text, rules, char_classes, allow_list)
        return pa.array(spans_by_row, arrow_type)

    return find_secrets(text)


def redact(text: Column | str, spans: Column | str, mask: str = "[SECRET]") -> Column:
    """Replace the spans from ``find_secret_spans`` with ``mask``, merging overlaps. Nulls are preserved."""

    @F.arrow_udf("string")
    def redact_secrets(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        results = []
        for row_text, row_spans in zip(
            iter_texts(texts), spans_by_row.to_pylist(), strict=True
        ):
            parts, cursor = [], 0
            for span in row_spans or ():
                if span["start"] >= cursor:
                    parts.append(row_text[cursor : span["start"]])
                cursor = max(cursor, span["end"])
            results.append(mask.join([*parts, row_text[cursor:]]))
        return pc.if_else(texts.is_valid(), pa.array(results, pa.string()), None)

    return redact_secrets(text, spans)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, from left to right.

    For window size w and character counts c, the entropy is log2(w) - sum(c * log2(c)) / w.
    Each step changes two counts, so only those terms are updated.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts: Counter[str] = Counter()
    total = 0.0
    for position, incoming in enumerate(candidate):
        if position >= window:
            outgoing = candidate[position - window]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if position + 1 >= window:
            yield (terms[window] - total) / window


def _find_high_entropy_spans(
    candidate: re.Match, char_class: CharacterClass
) -> list[list[int]]:
    """Merge high-entropy windows, padding each side by one window since a key's ends may have low entropy by chance."""
    spans: list[list[int]] = []
    for position, entropy in enumerate(
        window_entropies(candidate[0], char_class.window), candidate.start()
    ):
        if entropy < char_class.min_bits:
            continue
        start = max(position - char_class.window, candidate.start())
        end = min(position + 2 * char_class.window, candidate.end())
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _scan(
    text: str,
    rules: Sequence[Rule],
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span(0 if rule.whole_match else rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    covered = bytearray(len(text))

    def mark_covered(start: int, end: int) -> None:
        covered[start:end] = b"\1" * (end - start)

    for _, start, end in spans:
        mark_covered(start, end)
    for char_class in char_classes:
        for candidate in re.finditer(char_class.pattern, text):
            if any(re.fullmatch(pattern, candidate[0]) for pattern in allow_list):
                mark_covered(*candidate.span())
                continue
            for start, end in _find_high_entropy_spans(candidate, char_class):
                if 0 in covered[start:end]:
                    spans.append((ENTROPY, start, end))
                    mark_covered(start, end)
    return sorted(spans, key=lambda span: span[1])
