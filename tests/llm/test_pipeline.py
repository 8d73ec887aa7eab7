"""End-to-end tests that each pipeline stage is applied and clean documents are unchanged."""

import json
import random
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
        "score": "string",
    }
)
# Dummy card number for testing.
CARD_NUMBER = "4111111111111111"


def generate_sentence(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "su"], k=4)) for _ in range(n_words)
    )


TEXTS = {
    1: generate_sentence(1, 200),
    2: generate_sentence(1, 195),
    3: f"{generate_sentence(3, 100)} {generate_sentence(1, 60)}",
    4: f"{generate_sentence(4, 40)} {CARD_NUMBER}",
    5: generate_sentence(1, 70),
    6: "12345 !!!",
    7: None,
    8: "незнакомый язык",
}


def write_documents(folder, documents):
    rows = [
        (doc_id, text, "xx" if doc_id in range(6) else None, len(text or ""), "mine")
        for doc_id, text in documents
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, folder / "documents.parquet")


def run_stages(spark, folder, documents):
    """Run the pipeline and return each stage's output table, sorted by ``doc_id``."""
    write_documents(folder, documents)
    corpus_pipeline.publish(spark, str(folder), str(folder))
    return [
        pq.read_table(folder / name).sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("pipeline")


@pytest.fixture(scope="module")
def stages(spark, folder):
    edge_case_rows = [
        (4, TEXTS[4]),
        (9, ""),
        (10, generate_sentence(10, 30_000)),
        (None, TEXTS[1]),
    ]
    return run_stages(spark, folder, [*TEXTS.items(), *edge_case_rows])


def test_each_stage_retains_expected_documents(stages):
    ids_by_stage = [stage["doc_id"].to_pylist() for stage in stages]
    assert ids_by_stage[0] == [1, 2, 3, 4, 4, 5, 10, None]
    assert ids_by_stage[1] == [1, 3, 4, 5, 10, None]
    assert ids_by_stage[2] == ids_by_stage[3] == [1, 3, 4, 10, None]
    assert set(ids_by_stage[4]) == set(ids_by_stage[3])


def test_modifies_only_duplicate_passages_and_pii(stages):
    clean, deduplicated, masked, *_ = stages[3]["text"].to_pylist()
    assert (clean, deduplicated) == (TEXTS[1], generate_sentence(3, 100))
    assert (
        masked[:-15] == TEXTS[4][:-15]
        and CARD_NUMBER not in masked
        and len(masked) == len(TEXTS[4])
    )


def test_stages_preserve_document_columns(stages):
    for stage in stages[:-1]:
        assert stage.schema.equals(SCHEMA)
        for row in stage.to_pylist():
            assert (row["n_chars"], row["score"]) == (len(row["text"]), "mine")


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert not any(map(len, run_stages(spark, tmp_path, [])))


def test_sequence_token_totals_and_funnel_counts_match_stage_outputs(stages, folder):
    sequences = pq.read_table(folder / "sequences")
    assert sum(sequences["n_tokens"].to_pylist()) == sum(
        stages[-1]["length"].to_pylist()
    )
    funnel = json.loads((folder / "funnel.json").read_text())
    assert list(funnel.values()) == [12, 8, 6, 5, 5, len(stages[-1]), len(sequences)]


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    write_documents(tmp_path, TEXTS.items())
    first_stage = mock.Mock(
        side_effect=lambda spark, docs, sf_dir: docs.filter("doc_id < 4")
    )

    def run_pipeline(condition, **options):
        second_stage = mock.Mock(
            side_effect=lambda spark, docs, sf_dir: docs.filter(condition)
        )
        with mock.patch.object(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        ):
            return corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "out"), **options
            )

    with pytest.raises(Exception, match="cut short"):
        run_pipeline(assert_true(col("doc_id") < 3, "cut short").isNull())
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id > 1")
    assert sorted(
        row.doc_id for row in run_pipeline("doc_id > 1", resume=True).collect()
    ) == [2, 3]
    assert first_stage.call_count == 1
