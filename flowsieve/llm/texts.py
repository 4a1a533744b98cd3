"""Vectorized tokenization and hashing of text batches with NumPy, avoiding per-word Python loops."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 18

# Odd multiplier (2^64 divided by the golden ratio) used to combine hashes into a sequence hash.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_ROW_OVERHEAD_BYTES = 32


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    """Return the first ``count`` values of the SplitMix64 sequence for ``seed``."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER + seed)


def byte_batches(
    column: pa.Array, size: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Split a text column at row boundaries into batches of about ``size`` bytes. Nulls become empty values."""
    raw = column.cast(pa.large_binary()).fill_null(b"")
    batch_ids = (
        np.cumsum(pc.binary_length(raw).to_numpy() + _ROW_OVERHEAD_BYTES) // size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(raw)]
    ):
        yield slice(start, end), raw[start:end]


def text_batches(
    column: pa.Array, size: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``byte_batches`` decoded to Python strings. Invalid UTF-8 is replaced with U+FFFD."""
    for row_slice, raw in byte_batches(column, size):
        yield row_slice, [text.decode(errors="replace") for text in raw.to_pylist()]


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Yield the individual strings from ``text_batches``."""
    for _, texts in text_batches(column):
        yield from texts


class TokenizedTexts:
    """A batch of texts tokenized into words and stored as flat arrays.

    ``kind`` maps each character to a class, and a word is a maximal run of characters of the same class. Class 0
    marks separators and must include the newline character.

    Attributes:
        origins: start offset of each text in the concatenated characters, followed by the final end offset.
        folded: case-folded code of each character; 0 for separators.
        starts, ends: offsets of each word in the concatenated characters.
        bounds: text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``; ``counts[i]`` is its word count.
        owners, places: for each word, the index of its text and its position within that text.
        hashes: case-insensitive 64-bit hash of each word.
    """

    def __init__(self, texts: Sequence[str], kind: Callable[[str], int]):
        self._points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._points))
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.folded = self.per_character(
            lambda c: ord(c.lower()[0]) + 1 if kind(c) else 0, np.uint64
        )

        char_classes = self.per_character(kind, np.uint8)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        start_indices = np.flatnonzero(char_classes[boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.places = np.arange(len(self.starts)) - self.bounds[self.owners]
        self.hashes = self._hashes()

    def __len__(self) -> int:
        return len(self.starts)

    def per_character(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return lookup[self._points]

    def ngrams(self, n: int, values: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of words (or their ``values``) starting at each word, truncated at the end of its text."""
        return self.spaced_ngrams(range(n), values)

    def spaced_ngrams(
        self, offsets: Sequence[int], values: np.ndarray | None = None
    ) -> np.ndarray:
        """Like ``ngrams``, but for skip-grams at ``offsets``, which must start with 0. The spacing is not hashed."""
        values = self.hashes if values is None else values
        combined = values.copy()
        remaining = self.remaining()
        for offset in offsets[1:]:
            combined *= HASH_MULTIPLIER
            combined[:-offset] += values[offset:] * (remaining[:-offset] > offset)
        return splitmix64(combined + len(offsets))

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including the word itself."""
        return self.counts[self.owners] - self.places

    def _hashes(self) -> np.ndarray:
        """Compute multilinear word hashes: the sum of each character times a random key for its position in the word."""
        boundaries = np.concatenate([[0], self.starts])
        lengths = np.diff(boundaries, append=len(self.folded))
        position_deltas = np.ones(len(self.folded), np.intp)
        position_deltas[0], position_deltas[self.starts] = 0, 1 - lengths[:-1]
        terms = random_keys(lengths.max())[
            np.cumsum(position_deltas, out=position_deltas)
        ]
        terms *= self.folded
        return splitmix64(
            np.diff(np.cumsum(terms, out=terms)[boundaries + lengths - 1])
        )


def ngram_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text, tokenizing on whitespace.

    A text with at least one but fewer than ``n`` words produces a single hash.
    """
    words = TokenizedTexts(texts, lambda character: not character.isspace())
    ngrams, hash_sets = words.ngrams(n), []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist(), strict=False):
        hashes = np.sort(ngrams[start : start + max(count - n + 1, min(count, 1))])
        hash_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return hash_sets


def iter_ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the ``ngram_sets`` result for each row of a text column."""
    for _, texts in text_batches(column):
        yield from ngram_sets(texts, n)
