import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, md5, size

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_physical_plan
from tillroll.llm import queries
from tillroll.llm.quality import QualityRule, judge_quality, keep_quality
from tillroll.sources.tables import load

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_case_and_random_rows(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#🙂   \n\t\r\x85", k=rng.randrange(200)))
        for _ in range(300)
    ]
    rows = [
        *make_edge_case_documents(),
        (60, "again " * 50_000),
        *enumerate(random_texts, 100),
    ]

    actual = judge_quality(documents(spark, rows)).select(*BASE_COLUMNS).collect()

    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word = md5(col("id").cast("string"))
    hash_buckets_df = (
        spark.range(300_000)
        .groupBy(F.hash(word, lit("b"), lit("c")))
        .agg(collect_list(word).alias("words"))
    )
    first, second = hash_buckets_df.filter(size("words") == 2).first().words

    assert (
        judge_quality(documents(spark, [(1, f"{first} b c {second} b c")]))
        .first()
        .n_repeat_words
        == 0
    )


def test_each_rule_rejects_violations_and_boundary_values_pass(spark):
    # Synthetic text, deliberately degraded to trigger each rule.
    words = generate_text(200).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 200, 10)]
    cases = [
        ([], " ".join(words[:50])),
        ([], " ".join(words[:75] + words[:25])),
        (["too_short"], " ".join(words[:49])),
        (["too_short"], None),
        (["repeated_phrases"], " ".join(words[:74] + words[:26])),
        (
            ["word_length"],
            " ".join(word if len(word) < 5 else word * 3 for word in words),
        ),
        (["symbols"], " | ".join(words)),
        (["few_stop_words"], " ".join(word for word in words if len(word) > 4)),
        (["repeated_lines"], "\nmenu\nhome\n".join(lines)),
        (["bullet_lines"], "\n".join(f" • {line}" for line in lines)),
        (["ellipsis_lines"], "... \n".join(lines)),
        (["ellipsis_lines"], "…\n".join(lines)),
    ]

    actual = sorted(
        judge_quality(documents(spark, enumerate(text for _, text in cases))).collect()
    )

    assert [(row.failed_rules, row.kept) for row in actual] == [
        (failed_rules, not failed_rules) for failed_rules, _ in cases
    ]


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    docs = documents(spark, [(1, "ja ja nee"), (2, "nee nee ja"), (None, "ja")])

    filtered_df = keep_quality(
        docs,
        [QualityRule("agreeable", "n_stop_words", per="n_words", low=0.5)],
        stop_words=["ja"],
    )

    assert filtered_df.columns == docs.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {1, None}
    assert keep_quality(documents(spark, [])).collect() == []


def test_rules_run_as_single_projection_without_python_udfs_or_shuffle(
    spark, small_data
):
    for operator in (judge_quality, keep_quality):
        plan = get_physical_plan(operator(load(spark, small_data, "documents"))).split(
            "FileScan"
        )[0]

        assert plan.count("split(") == 1 and not re.search(
            "Python|Arrow|Exchange|Generate", plan
        )


def test_query_matches_reference_counts_and_quality_labels(spark, medium_data):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_data).collect()
    }
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()

    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: reference_counts(text)
        for doc_id, text in read_document_texts(medium_data).items()
    }
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    is_correct = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and not any(
        row.kept and row.base_failed for row in rows_by_id.values()
    )
