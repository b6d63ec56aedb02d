"""The low-quality documents and injected duplicates here are synthetic test data."""

import pytest

import corpus_pipeline
from reeltally.llm.byte_bpe import BytePairCodec, decode_documents
from reeltally.llm.queries import BYTE_RANKS_FILE
from reeltally.llm.tables import read_table, resolve_tokenizer_path
from reeltally.sources.scratch import materialize
from tests.llm.support import (
    make_document,
    read_sample_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import values

STORY = (
    "The ferry left at dawn, and by noon it was a speck on the water. It came back in the evening with the mail, "
    "a crate of pears and two men who had missed it the day before. No one on the quay was in a hurry."
)
OTHER_STORY = "It had rained for a week, and the path to the mill was soft. We took the long way, over the ridge."
FOOTER = "All of this is free to read, and we are glad of it."
CLEAN, COPY, JUNK, LEAK, NULL, EMPTY, REPEATED = range(-10, -3)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    """Return the input documents followed by the output of each pipeline stage."""
    tables = {
        name: read_sample_rows(name, "sf0.01")
        for name in ("documents", "labels", "benchmark")
    }
    for row in tables["documents"][:40]:
        row["text"] += f"\n{FOOTER}"
    tables["documents"] += [
        make_document(CLEAN, f"{STORY}\n{FOOTER}"),
        make_document(COPY, STORY.replace("The ferry", "The  Ferry")),
        make_document(JUNK, "BUY!! NOW!! " * 40),
        make_document(LEAK, f"{STORY} {tables['benchmark'][0]['text']}"),
        make_document(NULL, None, None),
        make_document(EMPTY, ""),
        *[make_document(REPEATED, OTHER_STORY, None)] * 2,
        make_document(None, STORY),
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
    results = [with_clashing_columns(read_table(spark, data_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_injected_documents_are_dropped_at_expected_stage(stage_results):
    injected_ids = [
        {doc_id for (doc_id,) in values(df.filter("doc_id < 0"), "doc_id")}
        for df in stage_results
    ]
    dropped_ids = [
        before - after for before, after in zip(injected_ids, injected_ids[1:])
    ]
    assert dropped_ids == [{JUNK, NULL, EMPTY}, set(), {COPY}, {LEAK}, set()]


def test_all_stages_except_last_preserve_schema(stage_results):
    assert all(df.dtypes == stage_results[0].dtypes for df in stage_results[:-1])
    assert values(stage_results[2].filter(f"doc_id = {CLEAN}"), "text", "n_chars") == [
        (STORY, len(STORY))
    ]


def test_tokens_decode_to_cleaned_texts(stage_results):
    decoded_df = decode_documents(
        stage_results[-1],
        BytePairCodec.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE)),
    )
    texts = [(doc_id, bytes(text).decode()) for doc_id, text in values(decoded_df)]
    assert texts == values(stage_results[-2], "doc_id", "text")
    assert texts[:2] == [(CLEAN, STORY), (REPEATED, OTHER_STORY)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
