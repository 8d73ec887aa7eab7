"""Tests that compare sketch-based diffs with exact set differences."""

import pytest

from leafcast.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from leafcast.llm.frames import sanitize_text
from leafcast.operators.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS

SCHEMA = "place int, text string, revised string, fingerprint string, row string"


def make_paragraphs(start, end):
    return "\n".join(f"Paragraph {number}." for number in range(start, end))


SIMILARITY_CASES = [
    (make_paragraphs(0, 500), make_paragraphs(2, 501), 498 / 501),
    (make_paragraphs(0, 3000), make_paragraphs(1000, 4000), 0.5),
    ("one\n\n  two \r\none", "two\none\n", 1.0),
    (None, " \n", 1.0),
    (None, "new", 0.0),
    *[
        (make_paragraphs(0, 2 * size), make_paragraphs(size, 3 * size), 1 / 3)
        for size in range(1, 40)
    ],
    *[(text, text, 1.0) for text in EDGE_CASE_TEXTS],
]


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        (i, old, new, "mine", "kept")
        for i, (old, new, _) in enumerate(SIMILARITY_CASES)
    ]
    old_digests, new_digests = (
        paragraph_digests(sanitize_text(name)) for name in ("text", "revised")
    )
    return create_small_dataframe(spark, rows + rows[:1], SCHEMA).withColumns(
        {"old": old_digests, "new": new_digests}
    )


def test_recovers_diffs_of_any_size(versions):
    result = compare_versions(versions, ["revised"]).collect()
    assert len(result) == len(SIMILARITY_CASES) + 1
    for row in result:
        assert row.revised.removed == sorted(set(row.old) - set(row.new))
        assert row.revised.added == sorted(set(row.new) - set(row.old))
        assert row.revised.likeness == pytest.approx(SIMILARITY_CASES[row.place][2])
        assert (row.fingerprint == row.revised.fingerprint) == (
            row.revised.likeness == 1
        )
        assert row.row == "kept"


def test_recovers_small_diffs_from_fingerprints_alone(versions):
    diff_col = compare_fingerprints(fingerprint("text"), fingerprint("revised"))
    result_df = versions.filter("place < 5").select("place", diff_col)
    diffs = dict(result_df.collect())
    assert (len(diffs[0].removed), len(diffs[0].added)) == (2, 1)
    assert diffs[1] is None
    assert [diffs[i].likeness for i in (0, 2, 3, 4)] == [498 / 501, 1.0, 1.0, 0.0]


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(
            create_small_dataframe(spark, [], SCHEMA), ["revised"]
        ).collect()
        == []
    )
