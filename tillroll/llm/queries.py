"""The text operators over a data folder that holds ``documents.parquet`` and ``pages.parquet``.

Each query reports digests of its operator's output, by which two runs can be compared; call the operator itself for the
ids, spans and files. Vocabularies come from the folder that ``TOKENIZER_DIR`` names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillroll.llm import archives, packing, quality, secrets, simhash, token_files, urls
from tillroll.llm.bpe import ByteBpe
from tillroll.llm.language import LanguageModel
from tillroll.llm.tokens import DocumentTokenizer, token_count, vocabulary_path
from tillroll.session import repartition_small_scan
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import (
    resolve_table_path,
    create_literal_dataframe,
    table_path,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
FOLDS, HELD_OUT_FOLD = 3, 1

# URL allow/block rules for the crawl, as (host, path, verdict).
SITE_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def load_training_tokenizer() -> DocumentTokenizer:
    return DocumentTokenizer(vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without normalizing column names, so that an extra ``_text`` column is not renamed to ``text``."""
    return spark.read.parquet(resolve_table_path(spark, table_path(data_dir, name)))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_raw_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 digests of its token IDs and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path(RANK_FILE))
    return bpe.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits and the smallest ID in its near-duplicate cluster."""
    components = simhash.find_near_duplicates(_read_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through web archives; return each page's payload size and digest, and the page it duplicates."""
    written = archives.write_archives(
        read_raw_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = archives.read_records(archives.read_index(written))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``SITE_RULES`` and verdict. Unmatched pages are allowed."""
    rules = create_literal_dataframe(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    return urls.apply_url_rules(read_raw_table(spark, data_dir, "pages"), rules)


def to_piece_records(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token IDs."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed piece's checksum and its position in both its document and its 2,048-token sequence."""
    return to_piece_records(
        packing.pack_documents(_read_texts(spark, data_dir), load_training_tokenizer())
    ).drop("token_ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files; return each document's stream offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_raw_table(spark, data_dir, "documents"),
        load_training_tokenizer(),
        output_dir,
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, marked ``held_out``, are excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = LanguageModel.fit(
        read_raw_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = model.predict(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it passes the filter, and the rules it fails."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality.judge_quality(_read_texts(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per regex kind, the SHA-256 of those spans, and all its spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets.scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.REGEX_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secrets.REGEX_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
