"""Tests for license scanning and SPDX license expressions."""

import pytest

from leafcast.llm.license_expressions import evaluate_expression, parse_expression
from leafcast.llm.licenses import scan_licenses
from leafcast.llm.queries import license_notices
from leafcast.llm.queries_sql import BASE_NOTICE_POSITIONS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    run_sql,
)
from tests.support import assert_same_rows

# These license notices are synthetic test data and do not apply to this code.
TEXTS = [
    "Released UNDER the\nMIT-License; CC BY-NC cc by nc.",
    "thunder the mit license, under the mit licenses, cc by ncé, Apache License, Version 2.0",
    "é /* SPDX-License-Identifier: GPL-3.0-or-later OR (MIT AND Apache-2.0) */",
    "SPDX-License-Identifier: (MIT\nOR BSD-3-Clause)",
    "An SPDX license identifier is a short name.",
    "word " * 300_000 + "cc by nc",
]


@pytest.mark.parametrize(
    ("expression", "restriction", "labels"),
    [
        ("mit or gpl-2.0+ and cc-by-nc-4.0", 0.25, ["cc-by-nc", "gpl-2", "mit"]),
        ("(mit or gpl-2.0) and cc-by-nc-4.0", 0.9, ["cc-by-nc", "gpl-2", "mit"]),
        ("mit and gpl-2.0-only with classpath-exception-2.0", 0.5, ["gpl-2", "mit"]),
        ("((licenseref-own))) and more", 1.0, ["licenseref-own"]),
        ("cc0-1.0. or so it says", 0.1, ["cc0"]),
    ],
)
def test_expressions_follow_precedence_and_parentheses(expression, restriction, labels):
    assert evaluate_expression(parse_expression(expression)) == (restriction, labels)


@pytest.mark.parametrize(
    "expression", ["", "mit or", "and mit", "(mit", "()", "mit with (a or b)"]
)
def test_rejects_malformed_expressions(expression):
    assert parse_expression(expression) is None


def test_detects_notices_and_spdx_tags_with_word_offsets(spark):
    rows = collect_sorted_by_id(
        scan_licenses(
            create_documents_df(spark, [*TEXTS, None, (6, None)], n_words="mine")
        )
    )
    assert [
        [(notice.word, *notice.labels) for notice in row.notices] for row in rows
    ] == [
        [(1, "mit"), (5, "cc-by-nc"), (8, "cc-by-nc")],
        [(11, "apache-2")],
        [(1, "apache-2", "gpl-3", "mit")],
        [(0, "malformed-tag")],
        [],
        [(300_000, "cc-by-nc")],
        [],
        [],
    ]
    assert [row.restriction for row in rows] == [
        0.9,
        0.25,
        0.25,
        1.0,
        0.0,
        0.9,
        0.0,
        0.0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_license_notices_match_reference_sql(spark, corpus_texts, tmp_path):
    docs_pdf = create_documents_df(
        spark, [*TEXTS, *EDGE_CASE_TEXTS, *corpus_texts.values()]
    ).toPandas()
    docs_pdf.to_parquet(tmp_path / "documents.parquet")
    report_df = license_notices(spark, str(tmp_path)).drop("labels", "score")
    assert_same_rows(report_df, run_sql(BASE_NOTICE_POSITIONS_SQL, tmp_path))
