"""The benchmark questions here are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import lit

from reeltally.llm import decontamination
from reeltally.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    template,
)
from reeltally.llm.queries import benchmark_contamination
from reeltally.llm.tables import SCHEMAS
from tests.llm.support import (
    make_document,
    make_documents_df,
    extra_columns_unchanged,
    make_numbered_documents,
    has_efficient_jvm_plan,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, sample_dir, values

QUESTION_TEMPLATE = "{} buys {} of flour and gives {} to {}. After that {} bakes bread while {} watches. How much has {} left?"
QUESTION = QUESTION_TEMPLATE.format("Mia", "12 kg", "3 kg", "Tom", "Mia", "Tom", "Mia")
SHORT_QUESTION = "which river is the longest"
GERMAN_TEXT = "Die Straße ist größer als der Fluß, und doch ist sie an keiner Stelle so naß wie er."


def make_benchmark_df(spark, *texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return with_clashing_columns(make_df(spark, rows + rows[:1], SCHEMAS["benchmark"]))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text = "Zoë pays $1,250.50 for three miles; the miles are 5% LONGER."
    assert " ".join(spark.range(1).select(template(lit(text))).first()[0]) == (
        "<name> pays <unit> <number> for <number> <unit> the miles are <number> <unit> longer"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_detects_copies_and_consistent_template_variants(
    spark, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"some words before {QUESTION} and after",
        QUESTION.upper().replace(" ", " |\n"),
        QUESTION_TEMPLATE.format(
            "Ann", "2.5 pounds", "one pounds", "Raj", "Ann", "Raj", "Ann"
        ),
        " ".join(QUESTION.split()[3:18]),
        "filler " * 50_000 + f"Tell me: {SHORT_QUESTION}?",
        GERMAN_TEXT.upper(),
        GERMAN_TEXT.title(),
        QUESTION_TEMPLATE.format(
            "Ann", "9 cups", "9 liters", "Raj", "Lee", "Ann", "Kim"
        ),
        " ".join(QUESTION.split()[:10]),
        "which river is the shortest, 1 2 3 4 5 6 7 8 9 10 11 12 13 14 yes",
        "",
        None,
    ]
    trivial_texts = ["yes", "1 2 3 4 5 6 7 8 9 10 11 12 13 14", "", None]
    benchmark_df = make_benchmark_df(
        spark, QUESTION, SHORT_QUESTION, GERMAN_TEXT, QUESTION, *trivial_texts
    )
    matches_df = find_benchmark_matches(
        make_documents_df(spark, make_numbered_documents(texts)), benchmark_df
    )
    assert values(matches_df) == [
        (0, 0, 25, 25, False),
        (1, 0, 25, 25, False),
        (2, 0, 25, 25, True),
        (3, 0, 14, 25, False),
        (4, 1, 5, 5, False),
        (5, 2, 18, 18, False),
        (6, 2, 16, 18, False),
    ]
    assert has_efficient_jvm_plan(matches_df)


def test_passage_shared_by_many_items_is_reported_once(spark, many_partitions):
    instruction = "read the question below with care and then give only the final answer in a single short line:"
    topics = [f"{first}{second}ish" for first in "abcde" for second in "fghijklm"]
    prompts = [f"{instruction} {topic} goats prefer {topic} hay" for topic in topics]
    variants = [
        QUESTION_TEMPLATE.format(
            "Mia", f"{100 + n} kg", "3 kg", "Tom", "Mia", "Tom", "Mia"
        )
        for n in range(40)
    ]
    benchmark_df = make_benchmark_df(spark, *prompts, *variants)
    texts = [
        instruction,
        prompts[7],
        " ".join(prompts[9].split()[10:]),
        QUESTION_TEMPLATE.format("Ann", "7 cups", "2 cups", "Raj", "Ann", "Raj", "Ann"),
        QUESTION_TEMPLATE.format(
            "Ann", "9 cups", "9 liters", "Raj", "Lee", "Ann", "Kim"
        ),
        " ".join(instruction.split()[:12]),
    ]
    documents_df = make_documents_df(
        spark, [*make_numbered_documents(texts), make_document(None, texts[2])]
    )

    matches_df = find_benchmark_matches(documents_df, benchmark_df)
    actual = values(matches_df, "doc_id", "item_id", "matched_tokens")
    assert actual == [
        (None, 9, 13),
        (0, 0, 18),
        (1, 0, 18),
        (1, 7, 23),
        (2, 9, 13),
        (3, 40, 25),
    ]
    assert has_efficient_jvm_plan(matches_df)
    all_pairs = values(
        find_benchmark_matches(documents_df, benchmark_df, many_items=1000),
        "doc_id",
        "item_id",
        "matched_tokens",
    )
    assert len(all_pairs) == 122 and set(actual) <= set(all_pairs)
    assert {match[0] for match in actual} == {match[0] for match in all_pairs}


def test_query_matches_reference_ngram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in read_sample_rows("benchmark", "sf0.01")
        )
    )
    expected = [
        (row["doc_id"], not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"])))
        for row in read_sample_rows("documents", "sf0.01")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert values(
        benchmark_contamination(spark, sample_dir("sf0.01")), "doc_id", "contaminated"
    ) == sorted(expected)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        make_document(1, QUESTION),
        make_document(1, QUESTION),
        make_document(None, QUESTION),
    ]
    rows += [
        make_document(2, "clean"),
        make_document(2, "clean"),
        make_document(3, None, None),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, QUESTION)
    )
    assert values(clean_df, "doc_id") == [(2,), (2,), (3,)]
    assert extra_columns_unchanged(clean_df)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_benchmark_matches(
        make_documents_df(spark, make_numbered_documents([QUESTION])),
        make_benchmark_df(spark),
    ).isEmpty()
    assert find_benchmark_matches(
        make_documents_df(spark, []), make_benchmark_df(spark, QUESTION)
    ).isEmpty()


def test_keeps_clean_document_sharing_id_with_contaminated_document(
    spark, many_partitions
):
    question = "Mia walks 3 km to the old mill and then 5 km along the river. How far does Mia walk in all?"
    clean_rows = [
        (None, "Nothing was borrowed here."),
        (1, None),
        (2, "Nor here."),
        (2, "Nor here."),
    ]
    rows = [make_document(*row) for row in clean_rows] + [
        make_document(doc_id, question) for doc_id in (None, 1, 2)
    ]
    benchmark_df = make_df(
        spark, [{"item_id": 1, "text": question}], SCHEMAS["benchmark"]
    )
    assert (
        values(
            drop_contaminated(make_documents_df(spark, rows), benchmark_df),
            "doc_id",
            "text",
        )
        == clean_rows
    )
