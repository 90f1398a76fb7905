import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, make_edge_case_documents, generate_text
from tillroll.llm import queries
from tillroll.llm.language import (
    MIN_SCORE,
    LanguageModel,
    SamplingConfig,
    build_automaton_record,
    count_phrases,
    normalize_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {
    "soft": "la le li lo mi ma ne nu é ou",
    "hard": "krt zak prz tsch ük grr dok st ß",
}


def reference_phrase_count(text, training_text):
    """Count greedy longest matches using a brute-force substring search of the training text."""
    start, n_phrases = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in training_text:
            end += 1
        start, n_phrases = end, n_phrases + 1
    return n_phrases


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(100, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    invalid_rows = [
        (90, None, "none"),
        (91, "12 34", "digits"),
        (None, generate_text(100), None),
    ]
    return documents(spark, [*rows, *invalid_rows, *rows[:1] * 200], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=80),
    st.lists(st.text("abcd", min_size=1, max_size=40), min_size=1),
)
def test_automaton_finds_longest_matches(training_text, texts):
    texts = [text.encode() for text in [*texts, training_text * 30]]

    actual = count_phrases(texts, [build_automaton_record(training_text.encode())])

    assert actual.tolist() == [
        [reference_phrase_count(text, training_text.encode()) for text in texts]
    ]


def test_long_matches_and_periodic_texts_agree_with_sequential_parse():
    training_text = normalize_text(generate_text(600)) + b" zzzzzzz"
    texts = [
        training_text,
        training_text[7:] * 3,
        b"z" * 5000,
        training_text[:512],
        normalize_text(generate_text(3000, 8)),
        b"z" * 700 + training_text,
    ]

    (actual,) = count_phrases(texts, [build_automaton_record(training_text)]).tolist()

    assert actual == [reference_phrase_count(text, training_text) for text in texts]
    assert actual[:4] == [1, 3, 715, 1]


def test_predict_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_language_text = (
        generate_text(500, 70, SYLLABLES["soft"])
        + " "
        + generate_text(5000, 71, SYLLABLES["hard"])
    )
    rows = [
        *make_edge_case_documents(),
        (70, mixed_language_text),
        (71, "12 + 3 = 15 🙂"),
    ]

    predictions = model.predict(documents(spark, rows)).collect()

    assert model.languages == ["hard", "soft"]
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(0, 0), (1, 0), (2, 0), (71, 0)}
    assert [row.lang_pred for row in predictions if row.doc_id == 70] == ["hard"]
    assert all(0 <= row.margin <= row.score <= 1 for row in predictions)


def test_filters_out_unknown_and_unselected_languages(spark, model):
    gibberish = "".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyz   ", k=900)
    )
    texts = [
        *(generate_text(80, 99, syllables) for syllables in SYLLABLES.values()),
        gibberish,
        "Привет, мир " * 40,
        None,
    ]
    docs = documents(spark, enumerate(texts))

    assert model.keep(docs).columns == docs.columns
    assert sorted(row.doc_id for row in model.keep(docs).collect()) == [0, 1]
    assert [row.doc_id for row in model.keep(docs, languages=["hard"]).collect()] == [1]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, labelled, tmp_path
):
    sampling_config = SamplingConfig(
        documents_per_language=9, passage_chars=100, max_documents=10
    )
    for name, df in {
        "one": labelled.coalesce(1),
        "many": labelled.distinct().repartition(5),
    }.items():
        LanguageModel.fit(df, sampling_config).save(str(tmp_path / name))

    single_partition, multi_partition = (
        pq.read_table(tmp_path / name).sort_by("lang") for name in ("one", "many")
    )
    assert single_partition == multi_partition and all(
        400 < n_bytes < 650 for n_bytes in single_partition["n_bytes"].to_pylist()
    )
    docs = documents(spark, [(1, generate_text(80, 99, SYLLABLES["soft"]))])
    assert (
        LanguageModel.load(spark, str(tmp_path / "one")).predict(docs).first().lang_pred
        == "soft"
    )


def test_ties_break_alphabetically_and_tiny_samples_are_not_favored(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(50), "twin b"),
            (2, generate_text(50), "twin a"),
            (3, "e", "a letter"),
        ],
        LABELLED_SCHEMA,
    )

    assert (
        LanguageModel.fit(docs)
        .predict(documents(spark, [(1, generate_text(200, 9))]))
        .first()
        .lang_pred
        == "twin a"
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    docs = documents(spark, [(1, "some text"), (2, "123"), (3, None)])
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    empty_model = LanguageModel.fit(empty_df)

    assert {row.lang_pred for row in empty_model.predict(docs).collect()} == {"und"}
    assert [row.doc_id for row in empty_model.keep(docs).collect()] == [1]
    assert model.predict(empty_df).collect() == []


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }

    predictions = queries.predicted_languages(spark, medium_data).collect()

    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] and row.score >= MIN_SCORE
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
