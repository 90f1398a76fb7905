"""Build packed training data from raw documents: filter by quality and language, deduplicate, redact, and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema, including any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER WORK_FOLDER
"""

import argparse
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm import packing, quality, secrets, simhash
from tillroll.llm.language import LanguageModel
from tillroll.llm.queries import to_piece_records, load_training_tokenizer
from tillroll.session import build_session, repartition_small_scan
from tillroll.sources import files
from tillroll.sources.scratch import new_scratch_path, scratch_scope
from tillroll.sources.tables import resolve_table_path, table_path
from tillroll.sources.versions import get_current_version, new_version

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_MARKER = "_INPUT"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality.keep_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and drop texts in unknown languages. Labels are unchanged."""
    return LanguageModel.fit(docs).keep(repartition_small_scan(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the lowest ID per connected component.

    Exact duplicate rows are also reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = secrets.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the document pieces with their token IDs.

    Use ``packing.assemble_sequences`` to combine the pieces into one row per sequence.
    """
    return to_piece_records(
        packing.pack_documents(
            repartition_small_scan(docs.select("doc_id", "text")),
            load_training_tokenizer(),
        )
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def _publish_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    work_folder: str,
) -> dict[str, str]:
    """Run the stages and return their Parquet output paths, skipping any already completed on the same input."""
    input_path = resolve_table_path(spark, table_path(data_dir, "documents"))
    stage_paths = {}
    for name, stage in stages:
        output_path = f"{work_folder}/{name}"
        input_fingerprint = files.get_path_fingerprint(spark, input_path)
        version_path = get_current_version(spark, output_path)
        if (
            version_path is None
            or files.read_text(spark, f"{version_path}/{_INPUT_MARKER}")
            != input_fingerprint
        ):
            with scratch_scope(spark), new_version(spark, output_path) as version_path:
                stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                    version_path
                )
                files.write_text(
                    spark, f"{version_path}/{_INPUT_MARKER}", input_fingerprint
                )
        input_path = stage_paths[name] = version_path
    return stage_paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    *_, pieces_path = _publish_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return spark.read.parquet(pieces_path)


def _build_sequences(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    return packing.assemble_sequences(pieces)


def write_training_data(
    spark: SparkSession, data_dir: str, work_folder: str
) -> dict[str, int]:
    """Publish each stage's output and the padded ``sequences`` under ``work_folder``, and return their row counts.

    Rerunning after an interruption resumes from the first incomplete stage. If the input documents change, every
    output gets a new version and earlier versions are retained.
    """
    stage_paths = _publish_stages(
        spark, [*STAGES, ("sequences", _build_sequences)], data_dir, work_folder
    )
    return {
        name: spark.read.parquet(path).count() for name, path in stage_paths.items()
    }


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_folder",
        help="where results are published; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        for name, n_rows in write_training_data(spark, **vars(args)).items():
            print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()
