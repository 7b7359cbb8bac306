"""Vectorised tokenisation and word hashing on the raw UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gymfold.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts.values[i]:ends[i]]``. ``starts`` has one row per text."""

    data: bytes
    starts: RaggedArray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts.values

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each full word, processed in 8-byte chunks."""
        starts, lengths = self.starts.values, self.lengths
        chunk_ids = RaggedArray.of_ranges(np.zeros_like(starts), (lengths + 7) // 8)
        offsets = chunk_ids.spread(starts) + 8 * chunk_ids.values
        chunks = self.packed(
            offsets, np.minimum(chunk_ids.spread(self.ends) - offsets, 8)
        )
        sums = chunk_ids.like(
            mix64(mix64(chunks) + chunk_ids.values.view(np.uint64))
        ).reduce(np.add)
        return self.starts.like(sums + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    def packed(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack the 1 to 8 bytes starting at each offset into a uint64."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return uint64_view[offsets] << (64 - 8 * sizes).view(np.uint64)

    def spell(self, indices: np.ndarray, is_valid: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings, with null where ``is_valid`` is false."""
        boundaries = np.stack([self.starts.values, self.ends], axis=1).ravel()
        offsets = pa.py_buffer(np.append(boundaries, len(self.data)).astype(np.int32))
        words_and_gaps = pa.StringArray.from_buffers(
            len(boundaries), offsets, pa.py_buffer(self.data)
        )
        return words_and_gaps.take(pa.array(2 * indices, mask=~is_valid))


def to_byte_arrays(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each value in a string or binary array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(texts: pa.StringArray, word_bytes: bytes) -> Words:
    """Split texts into maximal runs of the byte class ``word_bytes``, lowercasing A-Z."""
    padded = to_byte_arrays(pc.binary_join_element_wise("\n", texts, "\n", ""))
    data = padded.values.tobytes().lower()
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        data, RaggedArray(starts, np.searchsorted(starts, padded.bounds)), ends
    )


def normalize_text(texts: pa.StringArray) -> pa.StringArray:
    """Apply Unicode lowercasing and replace non-ASCII punctuation and symbols with spaces."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def ngram_hashes(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of each text."""
    ngrams = word_hashes.values.copy()
    remaining = word_hashes.remaining
    for step in range(1, n):
        ngrams *= GOLDEN_RATIO_64
        np.add(
            ngrams[:-step],
            word_hashes.values[step:],
            ngrams[:-step],
            where=remaining[:-step] > step,
        )
    return word_hashes.like(mix64(ngrams))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
