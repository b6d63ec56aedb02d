"""All addresses and numbers in this file are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest

from reeltally.llm.deobfuscation import normalise, build_default_transducers
from reeltally.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from reeltally.llm.queries import personal_data_per_document
from tests.llm.support import (
    make_document,
    make_documents_df,
    extra_columns_unchanged,
    make_numbered_documents,
    read_sample_rows,
    write_corpus,
)
from tests.support import values

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1.",
    "255",
    "256.",
    "0",
    " ",
    "-",
    "+1",
    "(",
    "4111 1111",
    "555",
    "é",
    "🌙",
]


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in matches]


@pytest.fixture(scope="module")
def transducers():
    return build_default_transducers()


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example.com"),
        ("email", "jo dot li at mail dot example dot org"),
        ("email", "jo {arroba} example {punto} es"),
        ("email", "jo @ example.com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "jо@еxample.cоm"),
        ("email", "jo\u200b@exam\u00adple.com"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 eins-eins-eins-eins"),
        ("card", "4111–1111–1111–1111"),
        ("phone", "plus one 202 five five five zerо one four seven"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(transducers, kind, disguised):
    text = f"🌙 seven\u200b [at] first, write: {disguised}; then two more."
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text, transducers)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com",
        "one or two, at one point three",
        "someone at the dot product",
        "Привет, это просто текст",
    ],
)
def test_ordinary_text_has_no_false_positives(transducers, text):
    assert find_spans(text, transducers) == []


def test_every_normalised_character_maps_to_source_span(transducers):
    text = "a\u200b twо one (dot) x"
    normalised = normalise(text, transducers)
    assert normalised.text == "a 21.x"
    source_texts = [
        text[slice(*normalised.source_span(i, i + 1))]
        for i in range(len(normalised.text))
    ]
    assert source_texts == ["a", " ", "twо ", "one", " (dot) ", "x"]


@pytest.mark.parametrize("motif", ["a", "0", "0 ", "one ", " at a", "+1", "a@"])
def test_long_repetitive_input_is_scanned_in_linear_time(transducers, motif):
    text = motif * 100_000 + "; @ . jo@example.com"
    assert [text[span.start : span.end] for span in find_spans(text, transducers)] == [
        "jo@example.com"
    ]


def test_query_matches_python_reference(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "0000001.2.3.4.5 1.2.3.256.7.8.9",
        "jo [at] example.com",
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(1500)]
    texts += [row["text"] for row in read_sample_rows("documents")]
    actual = values(
        personal_data_per_document(
            spark, write_corpus(tmp_path, documents=make_numbered_documents(texts))
        )
    )
    assert len(actual) == len(texts) and actual[4][-1] == "email:0:19"
    for (_, *counts, digest, spans), text in zip(actual, texts):
        expected_spans = find_reference_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))


def test_masking_preserves_all_rows_and_columns(spark):
    duplicate_row = make_document(
        1, "Mail jo [at] example.com or call +1 202 555 0147."
    )
    documents_df = make_documents_df(
        spark,
        [
            duplicate_row,
            duplicate_row,
            make_document(None, "1.2.3.4@example.com"),
            make_document(2, None),
            make_document(3, ""),
        ],
    )
    masked_df = mask_personal_data(documents_df)
    assert values(masked_df, "doc_id", "text") == [
        (None, "[EMAIL]"),
        *[(1, "Mail [EMAIL] or call [PHONE].")] * 2,
        (2, None),
        (3, ""),
    ]
    assert extra_columns_unchanged(masked_df)
    assert [len(spans) for _, spans in values(find_personal_data(documents_df))] == [
        2,
        2,
        2,
        0,
        0,
    ]
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
