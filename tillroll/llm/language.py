"""Language identification by cross-parsing (Ziv and Merhav 1993).

A suffix automaton accepts exactly the substrings of a language's training text. Running a new text through it greedily
splits that text into longest-match phrases. Each phrase costs the bits of a pointer into the training text, which
normalizes for training set size. The predicted language is the one that encodes the text in the fewest bits.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from tillroll.llm.columns import sanitize_text
from tillroll.llm.workers import (
    SLICE_BYTES,
    split_by_size,
    byte_lengths,
    limit_arrow_batch_size,
)
from tillroll.session import get_cluster_parallelism

UNDETERMINED = "und"
MIN_SCORE = 0.2

# Texts are split into fixed-size lanes to vectorize parsing across thousands of them. Neither size affects results.
_LANE_BYTES, _RUN_UP_BYTES = 256, 64
_PADDING = b"\0"
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_AUTOMATA_SCHEMA = (
    "lang string, n_bytes long, sources array<int>, symbols binary, targets array<int>"
)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample, and therefore on model size. Each distinct sampled text contributes one passage.

    Texts and passage offsets are selected by text hash. With many languages, ``max_documents`` reduces all their
    samples evenly.
    """

    documents_per_language: int = 256
    passage_chars: int = 512
    max_documents: int = 8192


def normalize_text(text: str) -> bytes:
    """Convert to lowercase UTF-8, collapsing each run of non-letter ASCII characters to a single space."""
    return b" ".join(
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACES).split()
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions, using the online construction of Blumer et al. 1985. The initial state is 0."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = links[state]
    return transitions


def build_automaton_record(text: bytes) -> dict:
    """Build the suffix automaton and flatten its transitions into source, symbol and target columns."""
    transitions = build_suffix_automaton(text)
    return {
        "n_bytes": len(text),
        "sources": np.repeat(
            np.arange(len(transitions), dtype=np.int32),
            [len(outgoing) for outgoing in transitions],
        ),
        "symbols": bytes(byte for outgoing in transitions for byte in outgoing),
        "targets": np.array(
            [target for outgoing in transitions for target in outgoing.values()],
            np.int32,
        ),
    }


def _build_transition_table(automaton: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column lookup and a flattened transition table.

    Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase. When a match cannot be
    extended, the initial state's transition is used. A byte not seen in training counts as its own phrase, and padding
    is not counted.
    """
    symbols = np.frombuffer(automaton["symbols"], np.uint8)
    alphabet = np.union1d(symbols, list(_PADDING))
    byte_to_column = np.full(256, len(alphabet), np.uint8)
    width = len(alphabet) + 1
    byte_to_column[alphabet] = np.arange(len(alphabet))
    sources = automaton["sources"]
    columns = byte_to_column[symbols]
    entries = automaton["targets"] * (2 * width)

    fallback_row = np.ones(width, np.int32)
    fallback_row[columns[sources == 0]] += entries[sources == 0]
    fallback_row[byte_to_column[_PADDING[0]]] = 0
    table = np.tile(fallback_row, (automaton["targets"].max() + 1, 1))
    table[sources, columns] = entries + (sources == 0)
    return byte_to_column, table.ravel()


def _parse_lanes(
    columns_by_position: np.ndarray, states: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse all lanes from ``states``; return each lane's final state and the number of phrases that start in it."""
    counts = np.zeros_like(states)
    for columns in columns_by_position:
        entries = table.take(states + columns)
        states = entries >> 1
        counts += entries & 1
    return states, counts


def _parse_lane(columns: list[int], state: int, table: memoryview) -> tuple[int, int]:
    """Scalar version of ``_parse_lanes``. For a single lane, Python ints are faster than arrays."""
    count = 0
    for column in columns:
        state, starts_phrase = divmod(table[state + column], 2)
        count += starts_phrase
    return state, count


def _count_phrases_per_lane(
    bytes_by_position: np.ndarray, is_continuation: np.ndarray, automaton: dict
) -> np.ndarray:
    """Count the phrases that start in each lane. ``is_continuation`` marks lanes continuing the previous lane's text.

    Parses that begin at different offsets quickly converge on a phrase boundary and agree from there on, so a warm-up
    pass over the preceding bytes almost always finds a lane's correct start state. When it does not, the lane is
    reparsed from the previous lane's actual end state.
    """
    byte_to_column, table = _build_transition_table(automaton)
    columns = byte_to_column[bytes_by_position]
    n_lanes = len(is_continuation)
    warmup_states, _ = _parse_lanes(
        columns[-_RUN_UP_BYTES:], np.zeros(n_lanes, np.int32), table
    )
    start_states = np.roll(warmup_states, 1) * is_continuation
    end_states, counts = _parse_lanes(columns, start_states, table)
    for lane in np.flatnonzero(
        is_continuation & (start_states != np.roll(end_states, 1))
    ):
        while (
            lane < n_lanes
            and is_continuation[lane]
            and start_states[lane] != end_states[lane - 1]
        ):
            start_states[lane] = end_states[lane - 1]
            end_states[lane], counts[lane] = _parse_lane(
                columns[:, lane].tolist(), int(start_states[lane]), table.data
            )
            lane += 1
    return counts


def count_phrases(texts: Sequence[bytes], automata: Sequence[dict]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per normalized, non-empty text."""
    n_lanes = np.array([math.ceil(len(text) / _LANE_BYTES) for text in texts])
    padded = b"".join(
        text.ljust(n * _LANE_BYTES, _PADDING) for text, n in zip(texts, n_lanes)
    )
    bytes_by_position = (
        np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    )
    first_lanes = np.cumsum(n_lanes) - n_lanes
    is_continuation = np.ones(n_lanes.sum(), bool)
    is_continuation[first_lanes] = False
    phrase_counts = [
        _count_phrases_per_lane(bytes_by_position, is_continuation, automaton)
        for automaton in automata
    ]
    return np.add.reduceat(phrase_counts, first_lanes, axis=1, dtype=np.int64)


def _predict_languages(
    texts: list[str], automata: Sequence[dict]
) -> list[tuple[str, float, float]]:
    predictions = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
    normalized_texts = {
        index: normalize_text(text)
        for index, text in enumerate(texts)
        if any(map(str.isalpha, text))
    }
    if normalized_texts and automata:
        # A phrase is encoded as either an offset into the training text or one of the 256 literal bytes.
        phrase_bits = np.log2([automaton["n_bytes"] + 256 for automaton in automata])
        bits = (
            count_phrases(list(normalized_texts.values()), automata)
            * phrase_bits[:, None]
        )
        scores = np.maximum(
            1 - bits / [8 * len(text) for text in normalized_texts.values()], 0
        )
        second_best, best = np.sort(
            np.vstack([scores, np.zeros(len(normalized_texts))]), axis=0
        )[-2:]
        for index, lang_index, score, margin in zip(
            normalized_texts, bits.argmin(axis=0), best, best - second_best
        ):
            predictions[index] = (automata[lang_index]["lang"], score, margin)
    return predictions


def _sample_passages(labelled: DataFrame, sampling_config: SamplingConfig) -> DataFrame:
    """Sample ``lang`` and ``passage`` rows by bucketing texts by hash and keeping the lowest hash in each bucket.

    Each task partially aggregates its buckets before the shuffle.
    """
    valid_docs = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = valid_docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    passage_offset = pmod(
        "draw", greatest(F.length("text") - sampling_config.passage_chars, lit(0)) + 1
    )
    passages = (
        texts.withColumn("draw", xxhash64("text"))
        .select(
            "lang",
            "draw",
            substring("text", passage_offset + 1, sampling_config.passage_chars).alias(
                "passage"
            ),
        )
        .groupBy(
            "lang",
            pmod("draw", lit(sampling_config.documents_per_language)).alias("slot"),
        )
        .agg(min_by("passage", "draw").alias("passage"))
    )
    rank_in_language = row_number().over(Window.partitionBy("lang").orderBy("slot"))
    return (
        passages.withColumn("turn", rank_in_language)
        .orderBy("turn", "lang")
        .limit(sampling_config.max_documents)
    )


def _fit_language_model(passages: pa.Table) -> pa.Table:
    text = normalize_text(" ".join(sorted(passages["passage"].to_pylist()))) + b" "
    return pa.Table.from_pylist(
        [{"lang": passages["lang"][0].as_py(), **build_automaton_record(text)}]
    )


class LanguageModel:
    """Language identification model with one suffix automaton per language."""

    def __init__(self, automata: DataFrame):
        self._spark = automata.sparkSession
        self._table = automata.toArrow().sort_by("lang")
        self.languages: list[str] = self._table["lang"].to_pylist()
        self._automata = self._spark.sparkContext.broadcast(
            self._table.to_pandas().to_dict("records")
        )

    @classmethod
    def fit(
        cls, labelled: DataFrame, sampling_config: SamplingConfig = SamplingConfig()
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``. Rows with no label or no letters are ignored, and duplicates count once."""
        passages = _sample_passages(labelled, sampling_config).repartition(
            get_cluster_parallelism(labelled.sparkSession), "lang"
        )
        return cls(
            passages.groupBy("lang").applyInArrow(_fit_language_model, _AUTOMATA_SCHEMA)
        )

    def save(self, path: str) -> None:
        self._spark.createDataFrame(self._table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        return cls(spark.read.parquet(path))

    def _answer(self) -> Column:
        automata = self._automata
        limit_arrow_batch_size(self._spark)

        @arrow_udf("lang_pred string, score double, margin double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[row_slice].to_pylist()
                for row_slice in split_by_size(byte_lengths(texts), SLICE_BYTES)
            )
            return pa.array(
                [
                    prediction
                    for chunk in chunks
                    for prediction in _predict_languages(chunk, automata.value)
                ],
                _PREDICTION_TYPE,
            )

        return cross_parse(sanitize_text("text"))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its ``score`` and its ``margin`` over the second-best language.

        Predictions use the full text and no other column. The score is the fraction of bits saved by encoding the text
        with that language, from 0 to 1. Ties go to the language that sorts first. Null texts and texts without letters
        get ``und`` with score 0, as does every text if the model has no languages. Returns one row per input row,
        including duplicates and rows with a null ``doc_id``.
        """
        return docs.select("doc_id", self._answer().alias("answer")).select(
            "doc_id", "answer.*"
        )

    def keep(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

        All columns are preserved. Random letters and scripts not seen in training score about 0. A model with no
        languages cannot score texts, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.where(col("text").rlike(r"\p{L}"))
        prediction = self._answer()
        allowed_languages = self.languages if languages is None else list(languages)
        return docs.where(
            prediction["lang_pred"].isin(allowed_languages)
            & (prediction["score"] >= min_score)
        )
