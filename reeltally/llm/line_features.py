"""Extract language-independent structural features from lines of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import Ragged

# The fraction of a line's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "full stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\>\t",
    "symbols": b"#$%&*+=@^_`~<[]{}",
}
_MAX_SHORT_WORD_LENGTH = 3


class LineFeatures(NamedTuple):
    """The source text index (``text``), ``length`` and feature vector (``traits``) of each non-blank line, in order."""

    text: np.ndarray
    length: np.ndarray
    traits: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract per-line features: length, duplication within the text, character distribution and word repetition."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.not_equal(lines, "")
    lines = lines.filter(is_non_blank)
    text_indices = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()

    features = np.column_stack(
        [
            np.log1p(lengths) / 5,
            ~_is_first_occurrence(
                text_indices, lines.dictionary_encode().indices.to_numpy()
            ),
            *_extract_character_features(lines),
            *_extract_word_features(lines),
        ]
    ).astype(np.float32)
    return LineFeatures(text_indices, lengths, features)


def add_neighbour_features(
    features: np.ndarray, sequence_ids: np.ndarray
) -> np.ndarray:
    """Append the feature deltas between each line and the previous and next lines in the same sequence."""
    indices = np.arange(len(sequence_ids))
    prev_indices = indices - (np.diff(sequence_ids, prepend=-1) == 0)
    next_indices = indices + (np.diff(sequence_ids, append=-1) == 0)
    return np.hstack(
        [features, features[prev_indices] - features, features[next_indices] - features]
    )


def _extract_character_features(lines: pa.Array) -> list[np.ndarray]:
    line_bytes = Ragged.from_binary(lines)
    class_count = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    bin_indices = (
        np.repeat(np.arange(len(lines)) * class_count, line_bytes.lengths)
        + byte_to_class[line_bytes.values]
    )
    counts = np.bincount(bin_indices, minlength=len(lines) * class_count).reshape(
        -1, class_count
    )
    class_ratios = (counts[:, 1:] / line_bytes.lengths[:, None]).T
    ends_sentence = np.isin(
        line_bytes.values[line_bytes.offsets[1:] - 1], list(b".?\"'")
    )
    starts_with_capital = pc.utf8_is_upper(
        pc.utf8_slice_codeunits(lines, 0, 1)
    ).to_numpy(zero_copy_only=False)
    return [*class_ratios, *np.sqrt(class_ratios), ends_sentence, starts_with_capital]


def _extract_word_features(lines: pa.Array) -> list[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(lines)
    words = word_lists.flatten()
    line_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    word_counts = pc.list_value_length(word_lists).to_numpy()

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(lines)) / word_counts

    adjacent_repeat_ratio = mean_per_line(
        (np.diff(word_ids, prepend=-1) == 0) & (np.diff(line_indices, prepend=-1) == 0)
    )
    repeat_ratio = mean_per_line(~_is_first_occurrence(line_indices, word_ids))
    short_word_ratio = mean_per_line(word_lengths <= _MAX_SHORT_WORD_LENGTH)
    return [
        adjacent_repeat_ratio,
        np.sqrt(adjacent_repeat_ratio),
        repeat_ratio,
        repeat_ratio**3,
        short_word_ratio,
        np.sqrt(short_word_ratio),
        np.log(mean_per_line(word_lengths)) / 2,
    ]


def _is_first_occurrence(group_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each code within its group."""
    is_first = np.zeros(len(codes), bool)
    is_first[
        np.unique(group_ids.astype(np.int64) << 32 | codes, return_index=True)[1]
    ] = True
    return is_first
