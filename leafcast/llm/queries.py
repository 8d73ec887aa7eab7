"""Report queries, each of which applies one operator to a full table in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    flatten,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    substring_index,
    to_json,
    trim,
)

from leafcast.llm.byte_bpe import decode_ids, encode_texts, load_ranks
from leafcast.llm.frames import repartition_if_small, sanitize_text
from leafcast.llm.language import fit_language_filters, identify_languages
from leafcast.llm.licenses import scan_licenses
from leafcast.llm.near_duplicates import near_duplicate_groups
from leafcast.llm.neighbours import fit_hash_family, nearest_neighbours
from leafcast.llm.packing import pack_documents
from leafcast.llm.pseudonyms import pseudonymise
from leafcast.llm.signatures import MinHashMatcher
from leafcast.llm.substrings import remove_repeated_passages
from leafcast.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.leafcast.pseudonym.secret"
DEMO_KEY = "a public key, for trials only"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset: anyone can undo pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or DEMO_KEY).encode()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = load_documents(spark, data_dir).withColumn("held_out", held_out)
    filters = fit_language_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    model_path = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(load_documents(spark, data_dir), model_path).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return nearest_neighbours(queries, vectors, fit_hash_family(vectors, k=5), k=5)


def repeated_passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by 20-gram deduplication, and hash the remaining text."""
    deduplicated = remove_repeated_passages(load_documents(spark, data_dir), window=20)
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    kept_sha256 = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into context-length sequences, with a checksum per piece."""
    return pack_documents(
        load_documents(spark, data_dir),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        window=CONTEXT_TOKENS,
        content=lambda ids: crc32(ids).alias("ids_crc32"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.8 on four-word shingles) and flag the one to keep."""
    return near_duplicate_groups(
        load_documents(spark, data_dir), MinHashMatcher(shingle_words=4)
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded bytes."""
    ranks = load_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    # to_json serialises the ids without allocating a string for each one.
    ids_csv = substring_index(substring_index(to_json("ids"), "[", -1), "]", 1)
    return decode_ids(
        encode_texts(load_documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its PII replaced by pseudonyms."""
    docs = pseudonymise(load_documents(spark, data_dir), get_pseudonym_key(spark))
    n_findings = size("findings").cast("long").alias("n_findings")
    return docs.select("doc_id", "text", n_findings, "findings")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences and the restriction score of the most restrictive one.

    Also report the count and positions of the three most common notices, ``BASE_NOTICES``.
    """

    def join_distinct_labels(notices_col: str) -> Column:
        distinct_labels = array_distinct(flatten(col(notices_col)["labels"]))
        return array_join(sort_array(distinct_labels), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    scanned = scan_licenses(load_documents(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_distinct_labels("base").alias("base_labels"),
        join_distinct_labels("notices").alias("labels"),
        col("restriction").alias("score"),
    )
