"""Compact, random-access binary files of token ids, sorted by ascending ``doc_id``.

Each file contains whole documents, with their token ids concatenated into one stream:

    token id blocks (see ``pfor``) | block start offsets and final end offset | one index entry per document | footer

The folder's manifest lists the files in order, with their ``doc_id`` ranges and token counts.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from tillroll.llm import pfor, storage
from tillroll.llm.columns import sanitize_text
from tillroll.llm.tokens import (
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
    flatten_token_ids,
    unflatten_token_ids,
)
from tillroll.llm.workers import (
    ddl_to_arrow_schema,
    split_by_size,
    slice_batches,
    to_record_batch,
)
from tillroll.session import get_cluster_parallelism

TOKENS_PER_FILE = 2**26

_MAGIC = b"PFORIDS1"
_FOOTER_FORMAT = "<QQ8s"
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_TOKENS_PER_READ = 2**20
_MANIFEST_SCHEMA = "file_no int, name string, min_doc_id long, max_doc_id long, n_docs long, n_tokens long, n_bytes long"


def _build_index_entries(doc_ids: pa.Array, counts: np.ndarray) -> np.ndarray:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), has_id, counts], dtype=_DOCUMENT_DTYPE
    )


def _write_file(
    sink: pa.NativeFile,
    slices: Iterable[tuple[pa.Array, pa.Array]],
    percentile: float,
    target_tokens: int,
) -> tuple:
    """Write ``(doc_id, token_ids)`` slices until ``target_tokens`` is reached; return the file's manifest statistics."""
    sizes = [np.zeros(1, _OFFSET_DTYPE)]
    index_entries = []
    pending_ids = np.empty(0, TOKEN_ID_DTYPE)
    n_tokens = 0

    def write_blocks(values: np.ndarray) -> None:
        if len(values):
            data, block_sizes = pfor.encode(values, percentile)
            sink.write(data)
            sizes.append(block_sizes)

    for doc_ids, token_ids in slices:
        ids, counts = flatten_token_ids(token_ids)
        index_entries.append(_build_index_entries(doc_ids, counts))
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        n_tokens += len(ids)
        if n_tokens >= target_tokens:
            break
    write_blocks(pending_ids)

    block_offsets = np.cumsum(np.concatenate(sizes), dtype=_OFFSET_DTYPE)
    documents = np.concatenate(index_entries)
    footer = struct.pack(_FOOTER_FORMAT, len(block_offsets), len(documents), _MAGIC)
    sink.write(block_offsets.tobytes() + documents.tobytes() + footer)
    non_null_doc_ids = documents["doc_id"][documents["has_id"]].tolist() or [None]
    return (
        non_null_doc_ids[0],
        non_null_doc_ids[-1],
        len(documents),
        n_tokens,
        sink.tell(),
    )


def write_token_files(
    docs_df: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    percentile: float = pfor.PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize the documents, write them to a new ``folder`` and return its manifest, one row per file.

    A null or empty text produces only the end-of-document token, and long texts are never truncated or split. Every
    row is written, including duplicates. Null ids sort first, and ties are ordered by text. Empty input produces no
    token files.
    """
    spark = docs_df.sparkSession
    schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)
    uri = storage.create_folder(spark, folder)
    encoder = tokenizer.on_workers(spark)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            (batch["doc_id"], encoder.get().encode(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        for file_no, first_slice in enumerate(slices):
            name = storage.new_file_name(".pfor")
            with storage.open_for_writing(f"{uri}/{name}") as sink:
                file_stats = _write_file(
                    sink, chain([first_slice], slices), percentile, tokens_per_file
                )
            yield to_record_batch([(file_no, name, *file_stats)], schema)

    texts_df = docs_df.select(col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_df = texts_df.withColumn("text", sanitize_text("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    storage.write_manifest(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
            "part", spark_partition_id()
        ),
        folder,
    )
    return storage.read_manifest(spark, folder)


class TokenFile:
    """Token file reader that loads the block and document indexes eagerly and reads blocks on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = source.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_offsets, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        n_bytes = n_offsets * _OFFSET_DTYPE.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        indexes = source.read_at(n_bytes, footer_offset - n_bytes)
        self._block_starts = np.frombuffer(indexes, _OFFSET_DTYPE, n_offsets)
        self.documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this file, using a single range read."""
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        return pfor.decode(data, offsets[:-1] - offsets[0])[
            offset_in_block : offset_in_block + stop - start
        ]


def _read_documents(
    file: TokenFile, file_start: int, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    documents = file.documents
    counts = documents["n_tokens"].astype(np.int64)
    starts = np.cumsum(counts) - counts
    if doc_id_range:
        in_range = (
            documents["has_id"]
            & (documents["doc_id"] >= doc_id_range[0])
            & (documents["doc_id"] <= doc_id_range[1])
        )
        documents = documents[in_range]
        counts = counts[in_range]
        starts = starts[in_range]
    for chunk in split_by_size(counts, _TOKENS_PER_READ):
        token_offset = int(starts[chunk.start])
        ids = unflatten_token_ids(
            file.ids(token_offset, token_offset + int(counts[chunk].sum())),
            counts[chunk],
        )
        doc_id = pa.array(
            documents["doc_id"][chunk].copy(), mask=~documents["has_id"][chunk]
        )
        yield pa.record_batch(
            {"doc_id": doc_id, "start": file_start + starts[chunk], "token_ids": ids}
        )


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset across the whole folder) and ``token_ids``.

    If an inclusive ``doc_id_range`` is given, only the files and blocks covering that range are read.
    """
    uri = storage.resolve_folder_uri(spark, folder)
    # This unpartitioned window runs in a single task, but the manifest has only one row per file.
    preceding_window = Window.orderBy("part", "file_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = storage.read_manifest(spark, folder).withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_window))
    )
    if doc_id_range:
        manifest_df = manifest_df.filter(
            (col("max_doc_id") >= doc_id_range[0])
            & (col("min_doc_id") <= doc_id_range[1])
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open_for_random_access(f"{uri}/{file['name']}") as source:
                yield from _read_documents(
                    TokenFile(source), file["start"], doc_id_range
                )

    files_df = manifest_df.select("name", "start").repartition(
        get_cluster_parallelism(spark)
    )
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )
