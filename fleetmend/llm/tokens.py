"""Encodes texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetmend.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    slice_by_bytes,
    utf8_bytes,
)

# UTF-8 lead bytes of the non-ASCII characters that can be whitespace.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_BYTE = 0x20

_BYTES_PER_CALL = 2**12
_BYTES_PER_DICTIONARY = 12 * 2**20


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Encodes whole texts to the same ids as ``tokenizers``, treating special tokens as plain text.

    Byte-level BPE never merges across word boundaries. With such a vocabulary, each distinct word
    in a multi-megabyte batch of text is encoded only once, which is several times faster.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids as a uint32 array. A null text yields an empty array."""
        if self._token_bytes is None:
            yield from (
                np.array(self._ids(text.as_py() or ""), np.uint32) for text in texts
            )
            return
        for part in slice_by_bytes(texts, _BYTES_PER_DICTIONARY):
            yield from self._encode_by_words(texts[part])
        pa.default_memory_pool().release_unused()

    def _encode_by_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, text_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        id_counts = np.diff(id_offsets)
        for start, end in pairwise(text_offsets):
            yield ids[
                concat_ranges(id_offsets[codes[start:end]], id_counts[codes[start:end]])
            ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word offsets, batching space-prefixed words."""
        data, offsets = utf8_bytes(words)
        starts = offsets[:-1]
        can_batch = _is_word_start(data)[starts] & (np.diff(offsets) > 1)
        batch_starts = starts[~can_batch | is_run_start(starts // _BYTES_PER_CALL)]
        batches = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([*batch_starts, len(data)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _bytes_per_token(vocabulary: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the vocabulary is not a plain byte-level BPE."""
    pre_tokenizer = vocabulary["pre_tokenizer"] or {}
    model = vocabulary["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not vocabulary["normalizer"]
        and not (
            model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
        )
        and all(token["special"] for token in vocabulary["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths


def _byte_class(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Flag spaces followed by a byte that cannot start whitespace. Includes an entry for the end."""
    is_non_space = ~_byte_class([*range(_SPACE_BYTE + 1), *_UNICODE_SPACE_LEAD_BYTES])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == _SPACE_BYTE) & is_non_space[data[1:]]
    return is_start


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space and before its trailing period or comma.

    Returns the words and each text's offset into them.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = _is_word_start(data)
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_idx] = (
        _byte_class(ascii_letters.encode())[data[punct_idx - 1]]
        & is_boundary[punct_idx + 1]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, offsets)
