"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from leafcast.llm.frames import repartition_if_small, temp_column_name
from leafcast.llm.language import UNDETERMINED, fit_language_filters, identify_languages
from leafcast.llm.near_duplicates import drop_near_duplicates
from leafcast.llm.packing import assemble_sequences, pack_documents
from leafcast.llm.pseudonyms import pseudonymise
from leafcast.llm.queries import PACKING_TOKENIZER, get_pseudonym_key, tokenizer_path
from leafcast.llm.substrings import remove_repeated_passages
from leafcast.runtime import build_session
from leafcast.sources.files import exists
from leafcast.sources.output import Output

# Minimum fraction of known n-grams for a text to match a trained language.
MIN_LANGUAGE_SCORE = 0.3


def _stash_original_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Select the id and text, and save the full row in a struct that operators cannot overwrite."""
    row = temp_column_name()
    return (
        repartition_if_small(docs).select("doc_id", "text", struct("*").alias(row)),
        row,
    )


def _restore_row_with_new_text(rewritten_df: DataFrame, row: str) -> DataFrame:
    updated_row = col(row).withField("text", col("text"))
    if "n_chars" in rewritten_df.schema[row].dataType.names:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    return rewritten_df.select(updated_row.alias(row)).select(f"{row}.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and keep the texts that match a language.

    Null and empty texts are dropped. If no document has a label, the result is empty.
    """
    filters = fit_language_filters(repartition_if_small(docs))
    texts_df, row = _stash_original_row(docs)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return identify_languages(texts_df, filters).filter(is_known).select(f"{row}.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(repartition_if_small(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping the first, and drop documents left empty."""
    texts_df, row = _stash_original_row(docs)
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return _restore_row_with_new_text(
        remove_repeated_passages(texts_df).filter(should_keep), row
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise personal data using the session's key. No rows are dropped."""
    texts_df, row = _stash_original_row(docs)
    return _restore_row_with_new_text(
        pseudonymise(texts_df, get_pseudonym_key(spark)), row
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk and its token ids to a 4096-token sequence."""
    return pack_documents(repartition_if_small(docs), tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result under its stage name and rereading it.

    Results go to ``output_dir`` or a new subdirectory of the shared directory; each run needs its
    own. A result only becomes visible once fully written, so ``resume`` can continue an interrupted
    run after its last completed stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    output = Output(spark, output_dir)
    if not resume and any(exists(spark, output.path(name)) for name, _ in STAGES):
        raise FileExistsError(
            f"{output.folder} holds an earlier run: resume it, or name another"
        )
    for name, stage in STAGES:
        resume = resume and exists(spark, output.path(name))
        if not resume:
            output.table(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(output.path(name))
    return docs


def publish(
    spark: SparkSession, data_dir: str, output_dir: str, *, resume: bool = False
) -> None:
    """Run the pipeline and write padded ``sequences`` and ``funnel.json`` (row count per stage)."""
    output = Output(spark, output_dir)
    packed_df = run(spark, data_dir, output_dir, resume=resume)
    output.table("sequences", assemble_sequences(packed_df))
    tables = {"documents": f"{data_dir}/documents.parquet"}
    tables |= {name: output.path(name) for name in (*dict(STAGES), "sequences")}
    output.report(
        "funnel",
        {name: spark.read.parquet(path).count() for name, path in tables.items()},
    )


def main() -> None:
    """Run the pipeline from the command line, via ``spark-submit`` or plain Python."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for all results of this run")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last finished stage"
    )
    publish(build_session(), **vars(parser.parse_args()))


if __name__ == "__main__":
    main()
