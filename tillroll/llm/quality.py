"""Heuristic quality filters: threshold rules compiled into a single projection of built-in functions.

Words are delimited by ASCII whitespace (space and the control characters from tab to carriage return). Lines are
delimited by line feeds and count only if they contain a word. The thresholds follow Rae et al. 2021, appendix A.1.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillroll.functions.columns import all_of, alias_columns
from tillroll.llm.columns import let, sanitize_text

NGRAM_SIZE = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this have from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un une du que est pour qui dans par pas sur au avec
    el y los las se del por con no una su para es al lo
    """.split())

# In Java regexes, \s matches exactly space and the control characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"


@dataclass(frozen=True)
class QualityRule:
    """Requires the metric ``count``, divided by the metric ``per`` if given, to be between ``low`` and ``high``.

    Bounds are inclusive, and a ratio of 0/0 passes. ``base`` marks rules that apply to every language and type of
    text.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    base: bool = False

    def holds(self, metrics: Column) -> Column:
        count = metrics[self.count]
        denominator = metrics[self.per] if self.per else lit(1)
        lower_checks = [] if self.low is None else [count >= denominator * self.low]
        upper_checks = [] if self.high is None else [count <= denominator * self.high]
        return all_of([*lower_checks, *upper_checks])


RULES = (
    QualityRule("too_short", "n_words", low=50, base=True),
    QualityRule(
        "repeated_phrases", "n_repeat_words", per="n_words", high=0.5, base=True
    ),
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=10),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def _find_items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                *(key(get(sorted_items, index + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice in the text.

    Sorting integers is much cheaper than sorting strings, so only n-grams that share a hash are compared as strings.
    """
    offsets = range(NGRAM_SIZE)

    def pack_hash_and_index(_: Column, index: Column) -> Column:
        return (
            shiftleft(
                F.hash(*(get(words, index + offset) for offset in offsets)).cast(
                    "long"
                ),
                32,
            )
            + index
        )

    def build_ngram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *(get(words, index + offset) for offset in offsets)).alias(
                "text"
            ),
            index.alias("at"),
        )

    first_words = F.slice(words, 1, greatest(size(words) - NGRAM_SIZE + 1, lit(0)))
    candidates = _find_items_with_duplicate_keys(
        transform(first_words, pack_hash_and_index),
        lambda packed: shiftright(packed, 32),
    )
    repeated_ngrams = _find_items_with_duplicate_keys(
        transform(candidates, build_ngram), lambda ngram: ngram["text"]
    )
    covered_indices = transform(
        repeated_ngrams,
        lambda ngram: array(*(ngram["at"] + offset for offset in offsets)),
    )
    return size(array_distinct(flatten(covered_indices)))


def _ends_in_ellipsis(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"\.\.\.|…$")


def _compute_metrics(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of all the metrics that a rule can reference."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *alias_columns({name: count.cast("long") for name, count in counts.items()})
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def build_result(metrics: Column) -> Column:
        failed_rules = array(*(when(~rule.holds(metrics), rule.name) for rule in rules))
        return struct(
            metrics.alias("measures"),
            (~all_of(rule.holds(metrics) for rule in rules if rule.base)).alias(
                "base_failed"
            ),
            all_of(rule.holds(metrics) for rule in rules).alias("kept"),
            array_compact(failed_rules.cast("array<string>")).alias("failed_rules"),
        )

    return let(
        let(sanitize_text("text"), lambda text: _compute_metrics(text, stop_words)),
        build_result,
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all metrics for the full text, ``base_failed``, ``kept`` and the ``failed_rules`` names.

    A null or empty text has no words and no lines. Each row is evaluated independently, including duplicates and rows
    with a null ``doc_id``.
    """
    evaluated = docs.select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("judged")
    )
    return evaluated.select(
        "doc_id",
        "judged.measures.*",
        "judged.base_failed",
        "judged.kept",
        "judged.failed_rules",
    )


def keep_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that ``judge_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])
