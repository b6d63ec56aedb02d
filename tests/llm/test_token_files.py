import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm.addressable_codes import (
    SegmentReader,
    find_optimal_widths,
    encode_segment,
)
from reeltally.llm.queries import WORD_TOKENIZER_FILE, token_file_contents
from reeltally.llm.tables import resolve_tokenizer_path
from reeltally.llm.token_files import (
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from reeltally.llm.tokenizing import TokenizerSpec
from tests.llm.support import (
    make_document,
    make_documents_df,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, values

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  A\tTEST,'s 42",
    "a<|endoftext|>b",
    "e \u0301x J\u030c ΟΔΟΣ İ\xa0\x1c\x0b\u2028🌙",
]
EDGE_CASE_TEXTS += ["#", "ÀÉ×ßǅ½ Яд"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_recording_reader(segment, read_sizes=None):
    def read_at(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return segment[offset : offset + size]

    return SegmentReader(read_at)


def make_skewed_values(count):
    rng = np.random.default_rng(count)
    return (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.sampled_from([None, [32], [8, 8, 8, 8], [1, 7, 24], [13, 19]]),
)
def test_values_round_trip_with_range_reads_and_random_access(numbers, widths):
    reader = make_recording_reader(encode_segment(np.array(numbers, np.uint32), widths))
    assert (
        reader.read(0, len(reader)).tolist()
        == numbers
        == [reader[i] for i in range(len(numbers))]
    )


@pytest.mark.parametrize("count", [504, 505, 511, 512, 513, 1024, 5000])
def test_reads_ranges_across_rank_directory_blocks(count):
    numbers = make_skewed_values(count)
    reader = make_recording_reader(encode_segment(numbers))
    for start in range(0, count, 73):
        assert reader.read(start, count - start).tolist() == numbers[start:].tolist()
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_point_lookup_reads_bounded_bytes_from_large_segment():
    numbers = make_skewed_values(200_000)
    read_sizes = []
    reader = make_recording_reader(encode_segment(numbers, [8, 8, 16]), read_sizes)
    read_sizes.clear()
    assert reader[int(numbers.argmax())] == numbers.max()
    assert sum(read_sizes) <= 3 * 8 + 2 * (8 + 64 + 8)


def test_bit_widths_adapt_to_values_and_invalid_input_is_rejected():
    skewed_values = np.array([15] * 999 + [60_000], np.uint32)
    assert find_optimal_widths(skewed_values) == [4, 12]
    assert len(encode_segment(skewed_values)) < len(skewed_values)
    with pytest.raises(ValueError):
        encode_segment(skewed_values, [4, 4])
    with pytest.raises(ValueError):
        make_recording_reader(bytes(64))


@pytest.mark.parametrize("remembered_words", [0, 3, 1000])
def test_word_cache_does_not_change_token_ids(library_ids, remembered_words):
    encode = TokenizerSpec.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), remembered_words
    ).encoder()
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1] + ["new words"], [""]):
        ids = encode(pa.array(texts))
        assert [row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])] == [
            library_ids(t) for t in texts
        ]


def test_word_cache_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError):
        TokenizerSpec.from_file(
            resolve_tokenizer_path("byte_bpe_50k.json"), remembered_words=10
        )


def test_query_matches_reference_tokenizer(spark, tmp_path, library_ids):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "long text " * 30_000,
        *(row["text"] for row in read_sample_rows("documents")),
    ]
    rows = [make_document(1000 - 7 * i, text) for i, text in enumerate(texts)]
    expected, start = [], 0
    for row in reversed(rows):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        values(token_file_contents(spark, write_corpus(tmp_path, documents=rows)))
        == expected
    )


def test_edge_case_rows_are_written_in_order_and_readable_by_position(
    spark, tmp_path, library_ids
):
    rows = [
        make_document(5, "b"),
        make_document(None, "no id"),
        make_document(5, "a c"),
        make_document(-1, None),
        make_document(5, "b"),
    ]
    tokenizer = TokenizerSpec.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    output_dir = str(tmp_path)
    write_token_files(
        make_documents_df(spark, rows),
        output_dir,
        tokenizer,
        end_id=70_000,
        segment_bytes=2,
    )
    (tmp_path / "tokens" / "00000-lost-attempt.dac").write_bytes(b"cut off")
    expected_tokens = [
        token
        for text in ("no id", "", "a c", "b", "b")
        for token in (*library_ids(text), 70_000)
    ]

    stored_rows = values(
        read_token_files(spark, output_dir), "start", "doc_id", "token_ids"
    )
    assert [doc_id for _, doc_id, _ in stored_rows] == [None, -1, 5, 5, 5]
    assert (
        np.frombuffer(b"".join(ids for *_, ids in stored_rows), "<u4").tolist()
        == expected_tokens
    )
    positions_df = make_df(
        spark,
        [{"position": n} for n in (None, 0, *range(-1, len(expected_tokens) + 1))],
        "position BIGINT",
    )
    assert values(read_tokens_at(positions_df, output_dir)) == list(
        enumerate(expected_tokens)
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows), output_dir, tokenizer, end_id=2
        )


def test_files_are_range_partitioned_across_full_doc_id_range(spark, tmp_path):
    ids = [-(2**63), *range(-20, 20), *range(2**63 - 19, 2**63)]
    tokenizer = TokenizerSpec.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    documents_df = make_documents_df(
        spark, [make_document(doc_id, "a") for doc_id in reversed(ids)]
    )
    write_token_files(
        documents_df, str(tmp_path), tokenizer, end_id=2, documents_per_file=5
    )
    ids_per_file = [
        doc_ids
        for _, doc_ids in values(
            spark.read.parquet(f"{tmp_path}/index"), "start", "doc_ids"
        )
    ]
    assert sum(ids_per_file, []) == ids and max(map(len, ids_per_file)) <= 6


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert token_file_contents(spark, write_corpus(tmp_path)).isEmpty()
