"""Encode texts as token ids with the ``tokenizers`` library, tokenizing each distinct word only once."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowsieve.llm.texts import byte_batches

BATCH_BYTES = 1 << 20
CACHED_PIECES = 340_000
CACHED_PIECE_BYTES = 40

_PIECES_PER_CALL = 1024


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and the ids of each
    piece are cached. For other tokenizers, and for texts that contain an added token, the whole text is encoded
    as one piece. Truncation and padding are disabled.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(end_id, *ids, *(token["id"] for token in config["added_tokens"]))
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._tokenizer: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids followed by ``end_id``, packed as ``dtype``. Nulls are treated as empty."""
        for _, texts in byte_batches(column, BATCH_BYTES):
            pieces, bounds = self._cut(texts)
            dict_array = pieces.dictionary_encode()
            ids = pa.array(
                self._ids_of(
                    dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
                ),
                pa.large_binary(),
            )
            offsets, data = _get_arrow_buffers(ids.take(dict_array.indices))
            for start, end in zip(
                offsets[bounds[:-1]].tolist(), offsets[bounds[1:]].tolist(), strict=True
            ):
                yield data[start:end].tobytes() + self._end

    def _cut(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts into pieces. Return all pieces and the index of each text's first piece."""
        offsets, data = _get_arrow_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[:-1] = _word_boundaries(data)
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, offsets)

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            for index, packed in zip(
                indices,
                self._tokenize([pieces[index] for index in indices]),
                strict=True,
            ):
                ids[index] = packed
                if (
                    len(self._known) < CACHED_PIECES
                    and len(pieces[index]) <= CACHED_PIECE_BYTES
                ):
                    self._known[pieces[index]] = packed
        return ids

    def _tokenize(self, pieces: list[bytes]) -> list[bytes]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoding.ids, self.dtype).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
            * self.dtype.itemsize
        ).tolist()
        return [
            packed[start:end]
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]


def _get_arrow_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data buffer of an array without nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which the byte-level regex always splits, regardless of context."""
    is_ascii = data < 0x80
    is_graphic = (data > 0x20) & (data < 0x7F)
    is_alnum = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    # Non-ASCII whitespace has a leading byte of C2, E1, E2 or E3.
    starts_non_space = is_graphic | ((data > 0xC2) & (data - 0xE1 > 2))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_alnum[:-1] & is_ascii[1:] & ~is_alnum[1:]) | (
        is_graphic[:-1] & (data[1:] == ord("\n"))
    )
    is_boundary[:-1] |= (data[:-1] == ord(" ")) & starts_non_space[1:]
    return is_boundary
