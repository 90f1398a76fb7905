import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    packed,
    generate_text,
    read_document_texts,
)
from tillroll.llm.queries import read_raw_table, load_training_tokenizer
from tillroll.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, rows):
    docs = documents(
        spark,
        (
            (doc_id, text, lang, None, text and len(text) or None)
            for doc_id, text, lang in rows
        ),
        DOCUMENT_SCHEMA,
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def test_each_stage_takes_effect_and_handles_edge_case_rows(spark):
    # The low-quality text, random letters and password are synthetic test data.
    rng = random.Random(1)
    unknown_language_text = " ".join(
        "".join(rng.choices("cfgjkvwxz", k=8)) if i % 12 else "the" for i in range(200)
    )
    injected_rows = [
        (100, generate_text(3000, 100), "en"),
        (101, generate_text(3000, 100) + " more", None),
        (102, " | ".join(generate_text(100, 102).split()), "en"),
        (103, unknown_language_text, None),
        (104, generate_text(100, 104) + " password=made-up-for-the-test end", "en"),
    ]
    edge_case_rows = [
        (doc_id, text, "en") for doc_id, text in make_edge_case_documents()
    ]

    results = run_pipeline_stages(spark, [*edge_case_rows, *injected_rows])

    doc_ids = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert doc_ids["quality_rules"] == Counter(
        [-(2**63), 2**63 - 1, None, 50, 50, 51, 51, 100, 101, 103, 104]
    )
    assert doc_ids["quality_rules"] - doc_ids["language_id"] == Counter([103])
    assert doc_ids["language_id"] - doc_ids["simhash_near_dedup"] == Counter([50, 101])
    (redacted_row,) = set(results["secret_scans"]) - set(results["simhash_near_dedup"])
    assert redacted_row.text == generate_text(
        100, 104
    ) + " [REDACTED] end" and redacted_row.n_chars == len(redacted_row.text)
    token_ids = reference_token_ids(
        load_training_tokenizer(), (row.text for row in results["secret_scans"])
    )
    token_stream = b"".join(
        piece.token_ids
        for piece in sorted(results["packing"], key=lambda p: (p.sequence_id, p.offset))
    )
    assert len(token_stream) == 4 * sum(map(len, token_ids)) and all(
        packed(ids) in token_stream for ids in token_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert not any(run_pipeline_stages(spark, []).values())


def test_pipeline_retains_most_documents_and_removes_duplicates(
    spark, small_data, tmp_path
):
    texts = read_document_texts(small_data)
    docs = read_raw_table(spark, small_data, "documents")
    extra_columns = {name: lit("extra") for name in ("_text", "doc id", "a.b", "`")}
    docs.withColumns(extra_columns).write.parquet(str(tmp_path / "documents.parquet"))

    retained_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }

    assert (
        0.6 * len(texts)
        < len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        < len(set(texts.values()))
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id")
        .collect()
        == []
    )


def test_pipeline_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    def append_documents(*doc_ids):
        rows = [
            (doc_id, generate_text(200, doc_id // 2), "en", None, None)
            for doc_id in doc_ids
        ]
        documents(spark, rows, DOCUMENT_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "documents.parquet")
        )

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error("stopped for the test").cast("string")
        )

    def run_with_failure_at(stage_index):
        stages = corpus_pipeline.STAGES
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(
                corpus_pipeline,
                "STAGES",
                [*stages[:stage_index], (stages[stage_index][0], failing_stage)],
            )
            corpus_pipeline.write_training_data(
                spark, str(tmp_path), str(tmp_path / "work")
            )

    def count_published_versions():
        return Counter(
            marker.parts[-3] for marker in tmp_path.glob("work/*/*/_PUBLISHED")
        )

    append_documents(2, 3, 4)
    run_with_failure_at(2)
    assert count_published_versions() == Counter(["quality_rules", "language_id"])

    row_counts = corpus_pipeline.write_training_data(
        spark, str(tmp_path), str(tmp_path / "work")
    )
    assert list(row_counts.values()) == [
        3,
        3,
        2,
        2,
        2,
        1,
    ] and count_published_versions() == Counter(list(row_counts))

    append_documents(6)
    run_with_failure_at(1)
    assert count_published_versions() == Counter([*row_counts, "quality_rules"])
