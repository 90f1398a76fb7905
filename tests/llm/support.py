"""Small corpora and helpers for testing the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillroll.llm.tokens import DocumentTokenizer
from tillroll.sources.tables import create_literal_dataframe

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    token_ids decoded fingerprint component component_id salt identity row copy_no part start length offset payload
    content refers_to original key value point host path rule verdict tree answer lang_pred score draw rank_no judged
    kept n_words spans
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two  WORDS\n\n",
    "it's 12,345.6 — naïve ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x 日本語、テキスト。 🙂🙂",
    "no\u00a0break\u2003wide\u0085next\x1cfile\x00nul\u2028line",
    "a <|endoftext|> b<|startoftext|>c",
    "same line\nsame line\n \nsame line\r\nlast",
]

_STOP_WORDS = "the of and to in is that it".split()


def generate_text(
    n_words: int,
    seed: int = 0,
    syllables: str = "ba ne ri to lu sha min dor el quo ph y",
) -> str:
    """Generate sentences of synthetic words, averaging about 40 words per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.2 else synthetic_word

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [36, 3, 1])[0]
        for _ in range(n_words)
    ).rstrip()


def make_edge_case_documents(
    long_doc_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and long texts, extreme and null IDs, a duplicate row, and one ID with two texts."""
    duplicate_row = (50, generate_text(80, seed=50))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), generate_text(long_doc_words, seed=1)),
        (2**63 - 1, generate_text(60, seed=2)),
        (None, generate_text(70, seed=3)),
        duplicate_row,
        duplicate_row,
        (51, generate_text(90, seed=4)),
        (51, generate_text(90, seed=5)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_literal_dataframe(spark, rows, schema).repartition(3)
    )


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return documents(spark, rows, "page_id long, url string, html string")


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def run_pages_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(Path(data_dir) / "pages.parquet"))
        return pa.table(connection.sql(sql))


def packed(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def reference_token_ids(
    tokenizer: DocumentTokenizer, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append the end-of-text token ID."""
    encodings = Tokenizer.from_file(tokenizer.path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, tokenizer.end_id] for encoding in encodings]
