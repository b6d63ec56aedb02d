"""Byte-level BPE encoding and decoding based on a token ranks file.

Each text is pre-tokenized into pieces with a regex. The distinct pieces in a batch are bucketed by length, and
each bucket becomes a padded matrix of byte tokens. On each iteration, every row merges its leftmost lowest-rank
pair, looks up the two resulting pairs in a hash table, and shifts the remaining tokens left. Rows with no
mergeable pair are removed from the matrix.

Token ids are stored as ``token_ids BINARY``: little-endian unsigned 32-bit integers, readable with
``numpy.frombuffer``. There is no shuffle, and each input row produces one output row, even with a null or duplicate id.
"""

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeltally.llm.batches import (
    TOKEN_ID_DTYPE,
    Ragged,
    iter_bounded_batches,
    lengths_to_offsets,
)
from reeltally.llm.columns import select_id_and_text

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16. The ``regex`` package recognizes them, but tiktoken
# treats them as unassigned, and token ids must not depend on which library splits the text.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_POST_UNICODE_16_PATTERN = (
    "["
    + "".join(
        regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in _POST_UNICODE_16_RANGES
    )
    + "]"
)
_NONCHARACTER = "\uffff"

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel for padding in token arrays and for "no merge" in rank arrays.
_NO_MERGE = np.iinfo(np.int32).max
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairHashTable:
    """An open-addressing hash table mapping adjacent token pairs to merged tokens, with vectorized probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = len(merged).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id of each pair, which is also its merge rank."""
        keys, slots = self._hash(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the table as a dict keyed by ``left << 32 | right``, for scalar lookups."""
        occupied = self._keys >= 0
        return dict(zip(self._keys[occupied].tolist(), self._merged[occupied].tolist()))

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


class BytePairCodec:
    """A BPE tokenizer in which a token's id is its merge rank. The vocabulary must contain all 256 single bytes.

    The letter and digit classes in ``pattern`` follow Unicode 16, as in tiktoken.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairHashTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a codec from a file with one base64 token and its rank per line.

        The codec is serialized with the tasks, so executors do not need access to the file.
        """
        lines = (
            line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of token ids."""
        pieces = self._split(texts)
        dict_arr = pieces.flatten().cast(pa.binary()).dictionary_encode()
        return (
            self._encode_pieces(dict_arr.dictionary)
            .take(dict_arr.indices.to_numpy())
            .join_rows(pieces.offsets.to_numpy())
        )

    def decode(self, token_ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes."""
        return (
            Ragged.from_binary(self._tokens)
            .take(token_ids.values)
            .join_rows(token_ids.offsets)
            .to_binary()
        )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text with the pattern, treating characters added after Unicode 16 as unassigned."""
        pieces = [self._pattern.findall(text) for text in texts.to_pylist()]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN)
        ).to_pylist():
            text, masked = texts[row].as_py(), pc.replace_substring_regex(
                texts[row], _POST_UNICODE_16_PATTERN, _NONCHARACTER
            )
            pieces[row] = [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked.as_py())
            ]
        return pa.array(pieces, pa.list_(pa.string()))

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Apply BPE merges to each piece in place in a shared token buffer, then compact the buffer."""
        piece_bytes = Ragged.from_binary(pieces)
        tokens = self._byte_tokens[piece_bytes.values]
        starts = piece_bytes.offsets[:-1]
        counts = piece_bytes.lengths

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        tokens[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1
        buckets = np.where(in_vocab, -1, np.searchsorted(BUCKET_WIDTHS, counts))

        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = tokens.take(starts[rows, None] + np.arange(width), mode="clip")
            matrix[np.arange(width) >= counts[rows, None]] = _NO_MERGE
            for finished_rows, merged in self._merge_matrix(rows, matrix):
                is_token = merged != _NO_MERGE
                tokens[
                    (starts[finished_rows, None] + np.arange(merged.shape[1]))[is_token]
                ] = merged[is_token]
                counts[finished_rows] = is_token.sum(axis=1)

        oversized_rows = np.flatnonzero(buckets == len(BUCKET_WIDTHS))
        pair_ranks = self._pairs.as_dict() if len(oversized_rows) else {}
        for row in oversized_rows:
            merged = _merge_by_heap(
                tokens[starts[row] : starts[row] + counts[row]].tolist(), pair_ranks
            )
            tokens[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )

        valid_mask = np.arange(len(tokens)) < np.repeat(
            starts + counts, piece_bytes.lengths
        )
        return Ragged(
            tokens[valid_mask].astype(TOKEN_ID_DTYPE), lengths_to_offsets(counts)
        )

    def _merge_matrix(
        self, rows: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair per row on each iteration, yielding row indices and padded tokens as rows finish.

        ``ranks[i, j]`` is the rank of the pair in columns ``j`` and ``j + 1``. A padding column on each side
        ensures that every token has two neighbours.
        """
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_MERGE)
        ranks = self._pairs.lookup(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != _NO_MERGE
            yield rows[~active], matrix[~active, 1:]
            rows, matrix, ranks, merge_pos, merged = (
                arr[active] for arr in (rows, matrix, ranks, merge_pos, merged)
            )

            prefix_mask = np.arange(matrix.shape[1] - 1) < merge_pos[:, None]
            matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            matrix[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._pairs.lookup(
                matrix[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._pairs.lookup(
                merged, matrix[row_idx, merge_pos + 1]
            )


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Null or empty text produces no tokens. Special tokens such as ``<|endoftext|>`` are encoded as ordinary text.
    With ``round_trip``, the ids are also decoded in the same pass and the bytes are returned as ``decoded``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text"):
            token_ids = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_ids.lengths,
                "token_ids": token_ids.to_binary(),
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(token_ids)} if round_trip else {})
            )

    schema = "doc_id BIGINT, n_tokens BIGINT, token_ids BINARY" + (
        ", decoded BINARY" if round_trip else ""
    )
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null ``token_ids`` decode to empty bytes, and an id beyond the vocabulary raises an error. The result is binary
    because a truncated sequence may end in the middle of a character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "token_ids"):
            decoded = codec.decode(
                Ragged.from_binary(batch["token_ids"], TOKEN_ID_DTYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.select(col("doc_id").cast("bigint"), "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id BIGINT, decoded BINARY")


def _merge_by_heap(tokens: list[int], pair_ranks: dict[int, int]) -> list[int]:
    """Apply the same merges in the same order as ``_merge_matrix``, avoiding its quadratic time on long pieces."""
    tokens = [_NO_MERGE, *tokens, _NO_MERGE]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))
    heap: list[int] = []

    def get_pair_rank(pos: int) -> int | None:
        return pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])

    def push_candidate(pos: int) -> None:
        if (rank := get_pair_rank(pos)) is not None:
            heapq.heappush(heap, rank << 32 | pos)

    for pos in range(1, len(tokens) - 1):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if get_pair_rank(pos) == rank:
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rank, _NO_MERGE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [token for token in tokens if token != _NO_MERGE]
