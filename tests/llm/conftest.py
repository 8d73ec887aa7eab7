"""Corpus fixtures that combine the smallest sample dataset with the edge-case texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_rows(tiny_dir):
    sample_rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    null_row = dict.fromkeys(sample_rows[0])
    edge_case_rows = [
        null_row | {"doc_id": 7000 + 90 * i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return sample_rows + edge_case_rows


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows):
    return {row["doc_id"]: row["text"] or "" for row in corpus_rows}


@pytest.fixture(scope="session")
def corpus_dir(corpus_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(corpus_rows), data_dir / "documents.parquet")
    return str(data_dir)
