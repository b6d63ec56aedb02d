from collections import defaultdict
from hashlib import md5

from reeltally.llm.line_dedup import (
    MIN_SITES,
    find_boilerplate_lines,
    remove_boilerplate,
)
from reeltally.llm.queries import documents_without_boilerplate
from reeltally.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from tests.llm.support import (
    make_document,
    make_documents_df,
    extra_columns_unchanged,
    has_efficient_jvm_plan,
    read_sample_rows,
)
from tests.support import assert_matches_sql, sample_dir, values


def test_query_matches_exact_distinct_counts(spark):
    rows = read_sample_rows("documents", "sf0.01")
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in row["text"].split("\n"):
            sites_by_line[line.strip(" \t\r")].add(row["source"])
    sites_by_line[""].clear()
    expected = []
    for row in rows:
        lines = row["text"].split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < MIN_SITES
        ]
        expected.append(
            (row["doc_id"], "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    result_df = documents_without_boilerplate(spark, sample_dir("sf0.01"))
    assert any(lines_removed for *_, lines_removed in expected) and values(
        result_df
    ) == sorted(expected)
    assert has_efficient_jvm_plan(result_df)
    assert_matches_sql(result_df, DOCUMENTS_WITHOUT_BOILERPLATE, sample_dir("sf0.01"))


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(
    spark, many_partitions
):
    site_counts = [3, *range(190, 211), 1500]
    rows = [
        make_document(
            n,
            "\n".join(f"on {count} sites" for count in site_counts if n < count),
            f"site {n}",
        )
        for n in range(1500)
    ]
    boilerplate_rows = find_boilerplate_lines(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=6
    ).collect()
    counts_by_hash = {
        bytes(row.line_hash): (row.sites, row.exact) for row in boilerplate_rows
    }
    actual = [
        counts_by_hash.get(md5(f"on {count} sites".encode()).digest())
        for count in site_counts
    ]
    assert actual[:-1] == [
        (count, True) if count >= 200 else None for count in site_counts[:-1]
    ]
    assert actual[-1][1] is False


def test_counts_distinct_sites_and_cleans_edge_case_rows_independently(spark):
    rows = [
        make_document(1, "Footer\n\nown heading\n  Footer\r", "a"),
        make_document(1, "Footer\n\nown heading\n  Footer\r", "a"),
        make_document(1, "own heading\nFooter", "a"),
        make_document(None, "Footer", None),
        make_document(None, "footer\n", "b"),
        make_document(2, "Footer\n" * 50_000 + "end", ""),
        make_document(3, None, "c"),
        make_document(4, "", "d"),
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows).selectExpr("*", "'extra' AS lines_removed"),
        min_sites=3,
    )
    assert values(cleaned_df, "doc_id", "text", "lines_removed") == [
        (None, "", 1),
        (None, "footer\n", 0),
        (1, "\nown heading", 2),
        (1, "\nown heading", 2),
        (1, "own heading", 1),
        (2, "end", 50_000),
        (3, None, 0),
        (4, "", 0),
    ]
    assert extra_columns_unchanged(cleaned_df)


def test_spare_copies_preserves_fully_duplicated_documents(spark):
    rows = [
        make_document(1, "Article\n\nEnd", "a"),
        make_document(2, "Article\n\nEnd", "b"),
        make_document(3, "Own\nEnd", "c"),
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=2, spare_copies=True
    )
    assert values(cleaned_df, "text", "lines_removed") == [
        ("Article\n\nEnd", 0),
        ("Article\n\nEnd", 0),
        ("Own", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).isEmpty()
