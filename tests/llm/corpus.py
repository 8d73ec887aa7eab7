"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb

from leafcast.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two  spaces,\ta tab\r\nand a last blank ",
    "It's 12345 o'clock; we'll say <s> </s> <unk> <|endoftext|> <0x0A> ▁ ▁▁a",
    "Straße İstanbul ΟΔΟΣ é ́x ﬁ 漢字かな 🙂👩‍👩‍👧 \U0001fae0",
    "no break em\u0085next\x1c\x1f\x00null",
    "a" * 5000 + " " * 70 + "ab" * 2000,
]


def generate_text(seed, n_words, vocabulary=10**6):
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def create_documents_df(spark, rows, **extra_columns):
    """Create a three-partition DataFrame from texts or (doc_id, text) pairs, plus constant columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    schema = ", ".join(
        ["doc_id long", "text string", *[f"`{name}` string" for name in extra_columns]]
    )
    return create_small_dataframe(
        spark, [(*row, *extra_columns.values()) for row in rows], schema
    ).repartition(3)


def collect_sorted_by_id(df):
    """Collect rows sorted by ``doc_id``, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def run_sql(query, data_dir):
    """Run a DuckDB query on the documents in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result = connection.sql(query)
    return list(result.columns), result.fetchall()
