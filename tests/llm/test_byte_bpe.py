import base64
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.byte_bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from reeltally.llm.queries import BYTE_RANKS_FILE, byte_pair_round_trip
from reeltally.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  \n\n b\t",
    "it's we'LL",
    "<|endoftext|>",
    "나무🌙 e\u0301\x00\x1f\x85\u2028",
    "1234567890" * 9,
]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_codec_and_reference(filename):
    lines = (
        line.rpartition(" ")
        for line in Path(resolve_tokenizer_path(filename)).read_text().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return BytePairCodec.from_file(
        resolve_tokenizer_path(filename)
    ), make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def english():
    return load_codec_and_reference(BYTE_RANKS_FILE)


def assert_same_ids(codec, reference, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [
        row.tolist() for row in np.split(ids.values, ids.offsets[1:])[:-1]
    ] == reference.encode_ordinary_batch(texts)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text("ab 'st.\n1éß나🌙", max_size=80), max_size=8))
def test_encoding_matches_tiktoken_for_arbitrary_texts(english, texts):
    assert_same_ids(*english, texts)


def test_encodes_pieces_at_bucket_boundaries_and_above_max_width(english):
    lengths = [
        width + delta for width in (*BUCKET_WIDTHS, 5000) for delta in (-1, 0, 1)
    ]
    assert_same_ids(
        *english,
        [
            (pattern * length)[:length]
            for length in lengths
            for pattern in ("a", "thein", "=-", "é")
        ],
    )


def test_pretokenization_matches_tiktoken_for_every_code_point(english):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    # An apostrophe attaches to a preceding symbol, but starts a new piece after a letter or digit.
    texts = [
        "'s".join(characters[start : start + 4096]) + "'s"
        for start in range(0, len(characters), 4096)
    ]
    assert_same_ids(*english, texts)


def test_multilingual_vocabulary_matches_tiktoken():
    assert_same_ids(
        *load_codec_and_reference("byte_bpe_multi_50k.tiktoken"),
        [*EDGE_CASE_TEXTS, "Größenwahn, привет, 你好世界"],
    )


def test_ties_merge_leftmost_pair_and_whole_tokens_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    codec = BytePairCodec(ranks)
    assert codec.encode(pa.array(["aaa", "xyz"])).values.tolist() == [
        256,
        ord("a"),
        257,
    ]
    assert_same_ids(
        codec, make_tiktoken_encoding(ranks), ["aaaaa xyz", "xyzxyz", "a" * 601]
    )


def test_query_matches_tiktoken(spark, tmp_path, english):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "long text " * 300_000,
        *(row["text"] for row in read_sample_rows("documents")),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(english[1].encode_ordinary(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert (
        values(
            byte_pair_round_trip(
                spark, write_corpus(tmp_path, documents=make_numbered_documents(texts))
            )
        )
        == expected
    )


def test_round_trip_keeps_duplicate_and_null_rows(spark, english):
    rows = [
        make_document(1, "same"),
        make_document(1, "same"),
        make_document(None, "no id"),
        make_document(2, None, None),
    ]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), english[0]), english[0]
    )
    assert values(decoded_df) == [
        (None, b"no id"),
        (1, b"same"),
        (1, b"same"),
        (2, b""),
    ]


def test_null_token_ids_and_empty_input_produce_empty_output(spark, english):
    null_tokens_df = make_df(
        spark, [{"doc_id": 1, "token_ids": None}], "doc_id BIGINT, token_ids BINARY"
    )
    assert values(decode_documents(null_tokens_df, english[0])) == [(1, b"")]
    assert encode_documents(make_documents_df(spark, []), english[0]).isEmpty()
