"""Byte-level BPE encoding and decoding, run as DuckDB queries within each Spark partition.

Each text is pre-tokenised into words, and each word starts as one (token, position) row per byte. A
recursive CTE joins adjacent tokens to the merge table and merges each word's leftmost lowest-rank
pair until no mergeable pair remains. Encoded words are cached per partition, so repeated words skip
the query. Decoding is an ordered aggregation of the tokens' bytes. No shuffle is required.

Merging one pair per iteration is quadratic in word length, so long words are encoded in chunks.
Chunking is exact for any ranks, for two reasons. First, no merge crosses a boundary that no token
spans. Second, a token sequence is the encoding of its bytes if every adjacent pair is, since the
first merge across a boundary would also occur for that pair in isolation. Two encodings that
overlap by a token can therefore be stitched together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from gymfold.llm.corpus import map_values
from gymfold.llm.ragged import RaggedArray
from gymfold.llm.words import to_byte_arrays

# Pre-tokenisation regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_TOKENS = 4_000_000
_CHUNK_BYTES = 256
# The recursive query needs over 100 bytes of memory per input byte.
_BYTES_PER_QUERY = 160_000

# Each row holds a token and the next token. The right row of a pair becomes the merged token.
_MERGE_LEFTMOST_SQL = """
WITH RECURSIVE tokens(word, pos, id, following, done) AS (
    SELECT word, unnest(range(len(ids))), unnest(ids), unnest(ids[2:]), false FROM words
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) | pos) AS rank_and_pos
            FROM tokens JOIN merges ON pair = ((id::BIGINT << 32) | following)
            WHERE NOT done GROUP BY word
        ), chosen AS (
            SELECT word, (rank_and_pos >> 32)::INT AS merged, rank_and_pos & 4294967295 AS start
            FROM best
        )
        SELECT word, if(pos > start, pos - 1, pos), if(pos = start + 1, merged, id),
               if(pos = start - 1, merged, following), start IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT done AND pos IS DISTINCT FROM start
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY word, pos
"""

_DECODE_SQL = """
SELECT text, if(count(digits) = count(*), unhex(string_agg(digits, '' ORDER BY pos)), NULL) AS bytes
FROM encoded LEFT JOIN spellings USING (id) GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token id, where the id is also the token's merge rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self) -> pa.Table:
        """Build the merge table, mapping each packed ``pair`` of 32-bit ids to a ``merged`` id."""
        ranks = self.ranks
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        columns = [
            pa.array(merges.keys(), pa.int64()),
            pa.array(merges.values(), pa.int32()),
        ]
        return pa.table(columns, names=["pair", "merged"])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise each row's full ``text`` and return the ``keep`` columns plus ``token_ids``.

    Null or empty text yields no tokens, and special tokens are treated as plain text. Duplicate
    rows are preserved, and an existing ``token_ids`` column is replaced. Runtime is linear in text
    length, but a long, non-repeating word with no safe split point takes one query iteration per
    merge. Rank ties are broken by merging the leftmost pair first.
    """
    codec_args = (vocabulary, vocabulary.merges())
    texts = coalesce("text", lit(""))
    return map_values(
        docs, texts, lambda: _Codec(*codec_args).encode, "token_ids array<int>", keep
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` and return the ``keep`` columns plus ``decoded``.

    The output is binary because a token sequence may end mid-character. A null or empty array
    decodes to empty bytes, and an array containing a null or unknown id decodes to null.
    """
    codec_args = vocabulary, vocabulary.merges()
    ids = coalesce(col("token_ids").try_cast("array<int>"), array())
    return map_values(
        df, ids, lambda: _Codec(*codec_args).decode, "decoded binary", keep
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for verifying that tokenisation is lossless.

    Adds ``decoded`` and ``packed_ids``, the token ids in the little-endian uint32 format that
    training jobs read. Both are empty for null or empty text. Long texts, duplicate rows and
    column name collisions are handled as in ``encode``.
    """
    codec_args = (vocabulary, vocabulary.merges())
    texts = coalesce("text", lit(""))
    schema = "packed_ids binary, decoded binary"
    return map_values(docs, texts, lambda: _Codec(*codec_args).round_trip, schema, keep)


class _Codec:
    """Per-partition BPE codec with an in-memory DuckDB database and a cache of encoded words.

    Cached words are stored in one flat array, as Python objects would use ten times the memory.
    """

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self._ranks = ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(merges).create("merges")
        tokens = pa.table(
            {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
        )
        self._db.from_arrow(tokens).select("id, hex(token) AS digits").create(
            "spellings"
        )
        self._forget()

    def encode(self, texts: pa.StringArray) -> list[pa.Array]:
        words = self._split(texts)
        dict_encoded = words.values.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        tokens = self._tokens.take(cache_indices[dict_encoded.indices.to_numpy()])
        return [
            RaggedArray(
                tokens.values, tokens.bounds[words.offsets.to_numpy()]
            ).to_arrow()
        ]

    def decode(self, id_lists: pa.ListArray) -> list[pa.Array]:
        ids = id_lists.flatten()
        pos = RaggedArray.of_sizes(
            np.arange(len(ids), dtype=np.int32), id_lists.value_lengths()
        )
        text_idx = pos.owners.astype(np.int32)
        self._db.register(
            "encoded", pa.table({"text": text_idx, "pos": pos.values, "id": ids})
        )
        texts = self._db.sql(_DECODE_SQL).to_arrow_table()
        decoded = texts["bytes"].take(
            pc.index_in(np.arange(len(id_lists)), texts["text"])
        )
        return [
            pc.if_else(pos.sizes > 0, decoded.combine_chunks().cast(pa.binary()), b"")
        ]

    def round_trip(self, texts: pa.StringArray) -> list[pa.Array]:
        (id_lists,) = self.encode(texts)
        ids = RaggedArray.from_arrow(id_lists)
        buffers = (4 * ids.bounds).astype(np.int32), ids.values.astype("<u4")
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return [packed, *self.decode(id_lists)]

    def _split(self, texts: pa.StringArray) -> pa.ListArray:
        words = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._stretches: dict[bytes, list[int]] = {}
        self._tokens = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))

    def _recall(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each distinct word's cache index, or -1. The hash table holds only ``words``."""
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return indices

    def _learn(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each distinct word's cache index, encoding and caching any misses."""
        cache_size = len(self._words) + len(self._stretches)
        if (
            cache_size > _MAX_CACHED_WORDS
            or len(self._tokens.values) > _MAX_CACHED_TOKENS
        ):
            self._forget()
        cache_indices = self._recall(words)
        ranks = self._ranks
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).to_numpy(zero_copy_only=False)
        # A word in the vocabulary maps directly to its id, regardless of how its bytes would merge.
        batchable = np.array(
            [len(w) <= _CHUNK_BYTES and w not in ranks for w in new_words], bool
        )
        ids = [
            [ranks[w]] if w in ranks else self._in_stretches(w)
            for w in new_words[~batchable]
        ]
        unbatched_tokens = RaggedArray.from_arrow(pa.array(ids, pa.list_(pa.int32())))
        parts = (
            self._tokens,
            unbatched_tokens,
            self._contract(new_words[batchable].tolist()),
        )
        insert_order = np.append(misses[~batchable], misses[batchable])
        cache_indices[insert_order] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(insert_order)])
        self._tokens = RaggedArray.of_sizes(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )
        return cache_indices

    def _contract(self, chunks: list[bytes]) -> RaggedArray:
        raw = to_byte_arrays(pa.array(chunks, pa.binary()))
        ids = raw.like(self._byte_ids[raw.values]).to_arrow()
        words = pa.table({"word": np.arange(len(chunks), dtype=np.int32), "ids": ids})
        batch_starts = np.searchsorted(
            raw.bounds, range(0, len(raw.values) + 1, _BYTES_PER_QUERY)
        )
        results = []
        for start, end in pairwise([*batch_starts, len(words)]):
            self._db.register("words", words[start:end])
            results.append(self._db.sql(_MERGE_LEFTMOST_SQL).to_arrow_table())
        merged = pa.concat_tables(results)
        return RaggedArray.of_sizes(
            merged["id"].to_numpy(), np.bincount(merged["word"].to_numpy())
        )

    def _in_stretches(self, word: bytes) -> list[int]:
        segments = list(self._between_unspanned_places(word))
        self._remember({segment[:_CHUNK_BYTES] for segment in segments})
        return [token for segment in segments for token in self._overlapping(segment)]

    def _between_unspanned_places(self, word: bytes) -> Iterator[bytes]:
        start = max_end = 0
        for pos in range(len(word)):
            end = pos + 1
            while end <= len(word) and word[pos:end] in self._beginnings:
                max_end = max(max_end, end) if word[pos:end] in self._ranks else max_end
                end += 1
            if max_end == pos + 1:
                yield word[start:max_end]
                start = max_end

    def _overlapping(self, segment: bytes) -> list[int]:
        """Encode in overlapping chunks, doubling each overlap until its first token matches."""
        tokens, offset, overlap = [], 0, 1
        while offset < len(segment):
            prefix_len = max(len(tokens) - overlap, 0)
            start = offset - sum(map(self._lengths.get, tokens[prefix_len:]))
            self._remember({chunk := segment[start : offset + _CHUNK_BYTES]})
            if prefix_len and self._stretches[chunk][0] != tokens[prefix_len]:
                overlap *= 2
            else:
                tokens[prefix_len:], offset, overlap = (
                    self._stretches[chunk],
                    offset + _CHUNK_BYTES,
                    1,
                )
        return tokens

    def _remember(self, chunks: set[bytes]) -> None:
        if uncached := [chunk for chunk in chunks if chunk not in self._stretches]:
            self._stretches.update(
                zip(uncached, self._contract(uncached).to_arrow().to_pylist())
            )

    @cached_property
    def _beginnings(self) -> set[bytes]:
        return {token[: end + 1] for token in self._ranks for end in range(len(token))}

    @cached_property
    def _lengths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self._ranks.items()}
