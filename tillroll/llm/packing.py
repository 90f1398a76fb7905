"""Sequence packing: concatenate all documents into one token stream and split it into fixed-length sequences."""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from tillroll.llm.columns import let, sanitize_text
from tillroll.llm.tokens import TOKEN_ID_BYTES, TOKEN_ID_DTYPE, DocumentTokenizer
from tillroll.llm.workers import slice_batches, byte_lengths
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_literal_dataframe

SEQUENCE_LENGTH = 2048


def _tokenize_with_partition_offsets(
    docs: DataFrame, tokenizer: DocumentTokenizer
) -> DataFrame:
    """First pass: tokenize each document and record its partition ID (``part``) and token offset in that partition."""
    encoder = tokenizer.on_workers(docs.sparkSession)
    column_names = ["doc_id", "token_ids", "doc_tokens", "start_in_part"]

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slice_batches(batches, "text"):
            token_ids = encoder.get().encode(batch["text"])
            counts = byte_lengths(token_ids) // TOKEN_ID_BYTES
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    token_ids,
                    counts,
                    total + np.cumsum(counts) - counts,
                ],
                names=column_names,
            )
            total += counts.sum()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    tokenized = texts.mapInArrow(
        tokenize_partition,
        "doc_id long, token_ids binary, doc_tokens long, start_in_part long",
    )
    # Materialize so that each row's partition ID and offset stay stable across task retries.
    return materialize(tokenized.withColumn("part", spark_partition_id()))


def _with_global_offsets(tokenized: DataFrame) -> DataFrame:
    """Second pass: add the global token offset ``doc_start``. Collects and broadcasts one number per partition."""
    partition_totals = sorted(
        tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect()
    )
    offset_rows = zip(
        (partition_id for partition_id, _ in partition_totals),
        accumulate((total for _, total in partition_totals), initial=0),
    )
    partition_offsets = create_literal_dataframe(
        tokenized.sparkSession, offset_rows, "part int, part_start long"
    )
    joined = tokenized.join(broadcast(partition_offsets), "part")
    return joined.withColumn("doc_start", col("part_start") + col("start_in_part"))


def _split_at_sequence_boundaries(token_ids: Column, sequence_length: int) -> Column:
    """Split a document into an array of pieces, one for each sequence that its token range overlaps."""
    doc_start = col("doc_start")
    doc_end = col("doc_start") + col("doc_tokens")

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = greatest(doc_start, sequence_start)
        start_in_doc = piece_start - doc_start
        length = least(doc_end, sequence_start + sequence_length) - piece_start
        return struct(
            start_in_doc.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            substring(
                token_ids, start_in_doc * TOKEN_ID_BYTES + 1, length * TOKEN_ID_BYTES
            ).alias("token_ids"),
        )

    return transform(
        sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1)), build_piece
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents into pieces that fill fixed-length sequences. Every sequence except the last is full.

    Each piece has ``doc_id``, ``doc_tokens``, ``start`` (within the document), ``length``, ``sequence_id``, ``offset``
    (within the sequence) and ``token_ids``. Texts and token IDs are never shuffled, so the token stream follows the
    input row order; sort or mix the rows first to control it.

    A null or empty text yields only the EOS token, and a long text spans as many sequences as it needs. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Empty input produces no pieces.
    """
    docs_with_offsets = _with_global_offsets(
        _tokenize_with_partition_offsets(docs, tokenizer)
    )
    pieces = let(
        col("token_ids"),
        lambda token_ids: _split_at_sequence_boundaries(token_ids, sequence_length),
    )
    return docs_with_offsets.select("doc_id", "doc_tokens", inline(pieces))


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows of ``sequence_id``, ``n_tokens``, ``boundaries`` and ``token_ids``.

    Sequences are padded to ``sequence_length`` unless their token count is a power of two. ``boundaries`` lists the
    pieces in order, for building attention masks and position IDs.
    """
    boundary_columns = ("offset", "length", "doc_id", "start")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*boundary_columns, "token_ids"))).alias("parts"),
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    token_ids = aggregate(
        "parts", lit(b""), lambda acc, piece: concat(acc, piece.token_ids)
    )
    return grouped.select(
        "sequence_id",
        n_tokens,
        transform("parts", lambda piece: piece.dropFields("token_ids")).alias(
            "boundaries"
        ),
        rpad(
            token_ids,
            padded_length * TOKEN_ID_BYTES,
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("token_ids"),
    )
