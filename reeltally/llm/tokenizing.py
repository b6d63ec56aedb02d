"""Encode text as token ids using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers

from reeltally.llm.batches import TOKEN_ID_DTYPE, Ragged, iter_bounded_slices

Encoder = Callable[[pa.Array], Ragged]

# The tokenizers library uses about 100 bytes of memory overhead per input byte in a call.
_MAX_BYTES_PER_CALL = 1 << 15
_WHITESPACE_PROBE_TEXT = "One two,  three\n\tfour 5"
# Printable Latin, Greek and Cyrillic characters, whose character classes are consistent across regex engines.
_FAST_PATH_WORD_PATTERN = r"^[\x{21}-\x{7e}\x{a1}-\x{4ff}]+$"


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON definition, serialised with each task so that executors do not need the file.

    A tokenizer that discards whitespace encodes a word the same way regardless of context. For such tokenizers, set
    ``remembered_words`` to enable a per-task cache of roughly that many words, which is several times faster and
    produces identical ids. Special token strings in the text are encoded as special tokens, as in the library.
    """

    definition: str
    remembered_words: int = 0

    @classmethod
    def from_file(cls, path: str, remembered_words: int = 0) -> "TokenizerSpec":
        return cls(Path(path).read_text(encoding="utf-8"), remembered_words)

    def __post_init__(self):
        if self.remembered_words:
            expected_ids = (
                Tokenizer.from_str(self.definition)
                .encode(_WHITESPACE_PROBE_TEXT, add_special_tokens=False)
                .ids
            )
            if (
                self.encoder()(pa.array([_WHITESPACE_PROBE_TEXT])).values.tolist()
                != expected_ids
            ):
                raise ValueError(
                    "This tokenizer encodes white space, so it cannot be applied word by word"
                )

    def encoder(self) -> Encoder:
        """Return a function that encodes texts without adding special tokens, for use within a single task."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        if not self.remembered_words:
            return partial(_encode_texts, tokenizer)
        encode_words = _CachingEncoder(
            _build_word_encoder(tokenizer, self.remembered_words), self.remembered_words
        )

        def encode(texts: pa.Array) -> Ragged:
            words = pc.ascii_split_whitespace(texts)
            return encode_words(words.flatten()).join_rows(words.offsets.to_numpy())

        return encode


class _CachingEncoder:
    """Wrap an encoder so that it only runs on cache misses. The cache is cleared once it exceeds ``capacity``."""

    def __init__(self, encode: Encoder, capacity: int):
        self._encode, self._capacity = encode, capacity
        self._forget()

    def __call__(self, strings: pa.Array) -> Ragged:
        if len(self._known) > self._capacity:
            self._forget()
        dict_array = strings.dictionary_encode()
        cache_indices = self._learn(dict_array.dictionary)
        return self._ids.take(cache_indices).take(dict_array.indices.to_numpy())

    def _learn(self, distinct_strings: pa.Array) -> np.ndarray:
        """Encode and cache any new strings, and return the cache index of every input string.

        The lookup builds its hash table on the input, which is the smaller side.
        """
        input_indices = pc.index_in(self._known, distinct_strings)
        cache_indices = np.full(len(distinct_strings), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        self._ids = self._ids.followed_by(
            self._encode(distinct_strings.take(miss_indices))
        )
        self._known = pa.concat_arrays(
            [self._known, distinct_strings.take(miss_indices)]
        )
        return cache_indices

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), Ragged.from_lists(
            [], TOKEN_ID_DTYPE
        )


def _build_word_encoder(tokenizer: Tokenizer, capacity: int) -> Encoder:
    """Build a word encoder that skips offset tracking, which dominates single-word calls and is not needed here.

    For tokenizers with a regex split followed by byte-level encoding, eligible words take a fast path that runs the
    pipeline steps directly and caches each piece, so "Word", "word" and "word," share the work on their common
    piece. Everything else falls back to the full library call.
    """
    pattern = _get_split_pattern(tokenizer)
    if pattern is None:
        return partial(_encode_texts, tokenizer)
    piece_or_space = regex.compile(f"{pattern}| ")
    encode_pieces = _CachingEncoder(partial(_encode_pieces, tokenizer), capacity)

    def encode(words: pa.Array) -> Ragged:
        is_fast_path = pc.match_substring_regex(words, _FAST_PATH_WORD_PATTERN)
        for added_token in tokenizer.get_added_tokens_decoder().values():
            is_fast_path = pc.and_not(
                is_fast_path, pc.match_substring(words, added_token.content)
            )
        pieces = [" "]
        for batch in _iter_string_batches(words.filter(is_fast_path)):
            pieces += piece_or_space.findall(
                tokenizer.normalizer.normalize_str(" ".join(batch)) + " "
            )
        pieces = pa.array(pieces, pa.string())
        space_indices = (
            pc.indices_nonzero(pc.equal(pieces, " ")).to_numpy().astype(np.int64)
        )
        fast_path_ids = encode_pieces(
            pieces.filter(pc.not_equal(pieces, " "))
        ).join_rows(space_indices - np.arange(len(space_indices)))

        is_fallback = pc.invert(is_fast_path)
        combined_ids = fast_path_ids.followed_by(
            _encode_texts(tokenizer, words.filter(is_fallback))
        )
        return combined_ids.take(
            pc.rank(is_fallback, tiebreaker="first").to_numpy().astype(np.int64) - 1
        )

    return encode


def _get_split_pattern(tokenizer: Tokenizer) -> str | None:
    """Return the split regex if the tokenizer normalises, keeps regex matches and byte-level encodes them, else None."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None
    if any(
        added_token.normalized
        for added_token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    match json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _encode_pieces(tokenizer: Tokenizer, pieces: pa.Array) -> Ragged:
    to_byte_level = normalizers.ByteLevel().normalize_str
    tokenize = tokenizer.model.tokenize

    def encode_batch(batch: list[str]) -> list[list[int]]:
        return [
            [token.id for token in tokenize(piece)]
            for piece in to_byte_level(" ".join(batch)).split(to_byte_level(" "))
        ]

    return _encode_in_batches(encode_batch, pieces)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    def encode_batch(batch: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return _encode_in_batches(encode_batch, texts)


def _encode_in_batches(
    encode_batch: Callable[[list[str]], list[list[int]]], strings: pa.Array
) -> Ragged:
    encoded_batches = (
        Ragged.from_lists(encode_batch(batch), TOKEN_ID_DTYPE)
        for batch in _iter_string_batches(strings)
    )
    return reduce(
        Ragged.followed_by, encoded_batches, Ragged.from_lists([], TOKEN_ID_DTYPE)
    )


def _iter_string_batches(strings: pa.Array) -> Iterator[list[str]]:
    return (
        strings[row_slice].to_numpy(zero_copy_only=False).tolist()
        for row_slice in iter_bounded_slices(strings, _MAX_BYTES_PER_CALL)
    )
