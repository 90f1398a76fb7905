"""Web archives packaged as ZIP files (WACZ), read in place.

An archive stores its WARC files without ZIP compression, along with CDXJ indexes of each record's offset and length.
Reading takes three steps, each returning a DataFrame: ``list_archives``, ``read_index`` and ``read_records``. Filter
the index to fetch a subset of records; nothing is extracted, and only the selected byte ranges are read.
"""

import hashlib
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    when,
)

from tillroll.llm import storage, warc, zips
from tillroll.llm.columns import salt_column
from tillroll.llm.workers import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    slice_batches,
    to_record_batch,
)
from tillroll.session import get_cluster_parallelism
from tillroll.sources.scratch import materialize

TARGET_ARCHIVE_BYTES = 256 * 1024 * 1024

_SUFFIX = ".wacz"
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_PAGES_MEMBER = "pages/pages.jsonl"
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_SCHEMA = "archive string, url string, timestamp string, mime string, position long, length long"
_ENTRIES_PER_BATCH = 10_000
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for duplicates, the lowest id with that payload in ``refers_to``.

    Aggregation uses only digests, not payloads. The join back to the pages is salted so that a frequently repeated
    payload does not cause skew.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("long")
    digest = unhex(sha2(payload, 256)).alias("content")
    url = make_valid_utf8("url").alias("url")
    keyed = pages.select(
        page_id,
        url,
        payload.alias("payload"),
        digest,
        salt_column(pages.sparkSession, page_id),
    )
    large = keyed.filter(octet_length("payload") >= min_revisit_bytes)
    counts = materialize(
        large.groupBy("content", "salt").agg(
            count("*").alias("n"), F.min("page_id").alias("first")
        )
    )
    totals = counts.groupBy("content").agg(
        F.sum("n").alias("n"), F.min("first").alias("original")
    )
    duplicates = materialize(
        counts.select("content", "salt").join(
            totals.filter(col("n") > 1).drop("n"), "content"
        )
    )
    refers_to = when(
        ~col("page_id").eqNullSafe(col("original")), col("original")
    ).alias("refers_to")
    return keyed.join(duplicates, ["content", "salt"], "left").select(
        "page_id", "url", "payload", refers_to
    )


def _surt_key(url: str) -> str:
    """Build the SURT sort key used by CDXJ: ``http://www.example.org/a`` becomes ``org,example,www)/a``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _write_member(
    archive: zipfile.ZipFile, name: str, compression: int, chunks: Iterable[bytes]
) -> dict:
    """Write one ZIP member and return its resource entry for ``datapackage.json``."""
    entry = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    entry.compress_type = compression
    with archive.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": checksum,
        "bytes": entry.file_size,
    }


def _write_archive(
    sink: pa.NativeFile, pages: Iterable[dict], date: str, target_bytes: int
) -> int:
    """Write pages until the WARC data reaches ``target_bytes``, and return the number of records written."""
    timestamp = re.sub(r"\D", "", date)
    index = []
    page_list = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = warc.target_uri(page["url"])
            digest = warc.payload_digest(page["payload"])
            record = zlib.compress(
                warc.format_record(page, digest, date), _GZIP_LEVEL, _GZIP
            )
            mime = "text/html" if page["refers_to"] is None else "warc/revisit"
            location = {
                "filename": posixpath.basename(_WARC_MEMBER),
                "offset": offset,
                "length": len(record),
            }
            entry = {
                "url": url,
                "mime": mime,
                "status": 200,
                "digest": f"sha1:{digest}",
            } | location
            index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
            page_list.append(json.dumps({"url": url, "ts": date}))
            yield record
            offset += len(record)
            if offset >= target_bytes:
                return

    with zipfile.ZipFile(sink, "w") as archive:
        resources = [_write_member(archive, _WARC_MEMBER, zips.STORED, iter_records())]
        for name, lines in ((_INDEX_MEMBER, sorted(index)), (_PAGES_MEMBER, page_list)):
            resources.append(
                _write_member(
                    archive,
                    name,
                    zips.DEFLATED,
                    (f"{line}\n".encode() for line in lines),
                )
            )
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _write_member(
            archive, "datapackage.json", zips.DEFLATED, [json.dumps(package).encode()]
        )
    return len(index)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to archives in the new ``folder``, and return its ``list_archives`` result.

    The payload is the full ``html`` in UTF-8, with null treated as empty. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest ``page_id`` gets a response record and the others get revisit records.
    Rows that tie for that id are all responses, and a null id is never referenced. A null ``url`` reads back as null.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    manifest_ddl = "name string, n_records long"
    uri = storage.create_folder(spark, folder)
    schema = ddl_to_arrow_schema(manifest_ddl)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        for first_row in rows:
            name = storage.new_file_name(_SUFFIX)
            with storage.open_for_writing(f"{uri}/{name}") as sink:
                n_records = _write_archive(
                    sink, chain([first_row], rows), date, archive_bytes
                )
            yield to_record_batch([(name, n_records)], schema)

    storage.write_manifest(
        _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, manifest_ddl
        ),
        folder,
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List ``archive`` URIs from the folder's manifest if present, otherwise find ``.wacz`` files recursively."""
    if storage.has_manifest(spark, folder):
        uri = concat(lit(f"{storage.resolve_folder_uri(spark, folder)}/"), "name")
        return storage.read_manifest(spark, folder).select(uri.alias("archive"))
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("archive"))


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from filter(None, lines)


def _iter_index_entries(uri: str) -> Iterator[tuple]:
    with storage.open_for_random_access(uri) as source:
        members = list(zips.iter_members(source))
        stored = (
            member
            for member in members
            if member.name.startswith("archive/") and member.method == zips.STORED
        )
        data_offsets = {
            posixpath.basename(member.name): member.data_at(source) for member in stored
        }
        indexes = [
            member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
        ]
        if not indexes:
            raise zips.ArchiveError(f"{uri} has no index.")
        for index in indexes:
            content = index.content(source)
            for line in _iter_lines(
                zips.inflate(content, _GZIP) if index.name.endswith(".gz") else content
            ):
                key, timestamp, fields = line.split(b" ", 2)
                if key == b"!meta":
                    continue
                entry = json.loads(fields)
                data_offset = data_offsets.get(posixpath.basename(entry["filename"]))
                if data_offset is None:
                    raise zips.ArchiveError(
                        f"{uri} has no stored member {entry['filename']}."
                    )
                byte_range = data_offset + int(entry["offset"]), int(entry["length"])
                yield uri, entry.get("url"), timestamp.decode(), entry.get(
                    "mime"
                ), *byte_range


def read_index(archives: DataFrame) -> DataFrame:
    """Return each record's ``archive``, ``url``, ``timestamp``, ``mime`` and byte range within the ZIP file."""
    schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for uri in batch["archive"].to_pylist()
            for entry in _iter_index_entries(uri)
        )
        while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield to_record_batch(rows, schema)

    return (
        archives.select("archive")
        .repartition(get_cluster_parallelism(archives.sparkSession))
        .mapInArrow(read_partition, _INDEX_SCHEMA)
    )


def _coalesce_read_ranges(entries: Iterable[dict]) -> Iterator[tuple[int, list[int]]]:
    """Merge contiguous records into reads of bounded size, yielding each read's start offset and record lengths."""
    start, end, lengths = 0, 0, []
    for entry in entries:
        if entry["position"] != end or end - start >= SLICE_BYTES:
            if lengths:
                yield start, lengths
            start, lengths = entry["position"], []
        lengths.append(entry["length"])
        end = entry["position"] + entry["length"]
    yield start, lengths


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index`` as ``warc.RECORD_SCHEMA`` rows. Large archives are split across tasks.

    ``payload_bytes`` and the base32 SHA-1 ``payload_digest`` are computed from the ``payload`` as read, and ``intact``
    indicates whether that digest matches the one in the record. A revisit has no payload; it reports the original
    payload's size and digest, and ``refers_to`` identifies the original page. An unparseable record fails the job.
    """
    schema = ddl_to_arrow_schema(warc.RECORD_SCHEMA)

    def decompress(record: bytes) -> bytes:
        return (
            zlib.decompress(record, _GZIP) if record.startswith(_GZIP_MAGIC) else record
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("archive"),
        ):
            with storage.open_for_random_access(uri) as source:
                for position, lengths in _coalesce_read_ranges(entries):
                    reader = pa.BufferReader(source.read_at(sum(lengths), position))
                    yield to_record_batch(
                        [
                            warc.parse_record(decompress(reader.read(length)))
                            for length in lengths
                        ],
                        schema,
                    )

    sort_keys = ["archive", "position"]
    partitioned = index.select(*sort_keys, "length").repartitionByRange(
        get_cluster_parallelism(index.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        read_partition, warc.RECORD_SCHEMA
    )
