"""Pack tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan assigns a
sequence and an offset to the n-th piece of each length, so pieces only need to be numbered and
joined to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from leafcast.llm.frames import expand, checkpoint_and_cleanup, sanitize_text
from leafcast.llm.packing_plan import Layout, plan_layouts
from leafcast.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from leafcast.operators.frames import create_small_dataframe

_SLOT_SCHEMA = (
    "length long, first_number long, end_number long, per_sequence long, "
    "first_sequence long, first_offset long, padding long"
)


def _tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split into pieces of up to ``max_length``."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos = np.array([eos_id], TOKEN_ID_DTYPE)

    def tokenize_and_split(texts: pa.Array, doc_ids: pa.Array):
        pieces = []
        for doc_id, text_ids in zip(
            doc_ids.to_pylist(), broadcast_encoder.value.encode(texts)
        ):
            ids = np.concatenate([text_ids, eos])
            for start in range(0, len(ids), max_length):
                piece = ids[start : start + max_length]
                pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
        return zip(*pieces)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return expand(
        docs, [sanitize_text(), col("doc_id").cast("long")], tokenize_and_split, schema
    )


def padding_length(n_tokens: int, window: int) -> int:
    """Return the padding needed to fill the window, or 0 if ``n_tokens`` is a power of two."""
    return 0 if n_tokens.bit_count() == 1 else window - n_tokens


def _slots(layouts: Sequence[Layout], window: int) -> Iterator[tuple]:
    """Yield one row per layout run, mapping a range of piece numbers to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        padding = padding_length(layout.tokens, window)
        for length, n_pieces in layout.runs:
            end_number = assigned_counts[length] + n_pieces * layout.sequences
            yield length, assigned_counts[
                length
            ], end_number, n_pieces, first_sequence, offset, padding
            assigned_counts[length], offset = end_number, offset + length * n_pieces
        first_sequence += layout.sequences


def _number_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number``, the zero-based index of each piece among pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets (``lane``) that are numbered separately.
    There is at most one bucket per length plus eight per shuffle partition, which bounds the size
    of both broadcasts.
    """
    spark = pieces.sparkSession
    n_salt_buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = sum(histogram.values())
    buckets_per_length = [
        (length, -(-count * n_salt_buckets // total))
        for length, count in histogram.items()
    ]
    salted = pieces.join(
        broadcast(
            create_small_dataframe(spark, buckets_per_length, "length long, lanes long")
        ),
        "length",
    )
    salted = salted.withColumn("lane", pmod(xxhash64("doc_id", "start"), "lanes"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("before", preceding_count)
        .drop("count")
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy(*pieces.columns)
    )
    salted = salted.join(broadcast(bucket_offsets), ["length", "lane"])
    return salted.withColumn("number", col("before") + row_in_bucket - 1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 4096,
    eos_id: int = 2,
    max_padding_ratio: float = 0.02,
    content: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Pieces are packed without gaps. Each row also has ``doc_id``, ``start``, ``length``,
    ``doc_tokens``, the sequence's ``padding``, and ``ids`` encoded as little-endian uint32. Pass
    ``content`` to replace the ids with a derived column, so they are neither stored nor shuffled.
    Any tokenizer file is supported; those that drop whitespace encode each distinct word only once.

    Documents are split only when they exceed the window. If padding would exceed
    ``max_padding_ratio`` of the total capacity, allowing one extra window for the last sequence,
    they are split into smaller pieces. A null or empty text produces only the EOS token. Rows are
    not deduplicated.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    encoder = TextEncoder(tokenizer_path)
    max_length = window
    piece_columns = ["doc_id", "start", "length", content(col("ids")), "doc_tokens"]
    while True:
        pieces = checkpoint_and_cleanup(
            _tokenize_into_pieces(docs, encoder, eos_id, max_length).select(
                piece_columns
            )
        )
        histogram = dict(pieces.groupBy("length").count().collect())
        layouts = plan_layouts(histogram, window)
        n_sequences = sum(layout.sequences for layout in layouts)
        padding = sum(
            layout.sequences * padding_length(layout.tokens, window)
            for layout in layouts
        )
        if padding < window * (1 + max_padding_ratio * n_sequences) or max_length == 1:
            break
        max_length = max(max_length // 4, 1)

    slots = broadcast(
        create_small_dataframe(docs.sparkSession, _slots(layouts, window), _SLOT_SCHEMA)
    )
    index_in_slot = col("number") - col("first_number")
    joined = (
        _number_pieces(pieces, histogram)
        .join(slots, "length")
        .withColumn("place", index_in_slot)
    )
    return joined.filter(
        (index_in_slot >= 0) & (col("number") < col("end_number"))
    ).select(
        *pieces.columns,
        expr("first_sequence + place div per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
        "padding",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per training sequence.

    ``ids`` contains the ``n_tokens`` concatenated token ids, right-padded with ``pad_id``.
    ``pieces`` lists each piece's ``offset``, ``length``, ``doc_id`` and ``start``, for deriving
    attention masks and position ids. Each group holds at most one window of tokens. Empty input
    produces empty output.
    """
    metadata_columns = ["offset", "length", "doc_id", "start"]
    sequences = pieces.groupBy("sequence_id", "padding").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*metadata_columns, "ids"))).alias("pieces"),
    )
    # array_join only accepts strings. The casts preserve the underlying bytes.
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    n_bytes = (TOKEN_ID_DTYPE.itemsize * (col("n_tokens") + col("padding"))).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, n_bytes, lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
