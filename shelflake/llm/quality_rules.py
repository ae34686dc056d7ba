"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.corpus import WORD, bind_once, texts

_REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for on with as be by are this from have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par pas au sur avec "
    "el y los del se las por con no una su para es al"
).split()


class Rule(NamedTuple):
    """Inclusive bounds on one metric. The rule is skipped for texts with fewer than ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("n_words", least=20),
    Rule("repeat_word_ratio", most=0.3),
    Rule("mean_word_length", least=2.5, most=15),
    Rule("symbols_per_word", most=0.2),
    Rule("capital_ratio", most=0.5),
    Rule("alphabetic_word_ratio", least=0.7),
    Rule("stutter_ratio", most=0.25),
    Rule("stop_word_ratio", least=0.03, from_words=50),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.5),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The n-grams are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).window == entry.window) | (
                F.get(sorted_ngrams, i + 1).window == entry.window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            bind_once(
                bind_once(F.sort_array(indexed), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_WINDOW + 1)
    ngrams = F.transform(
        ngram_starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW)),
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def count_matching_items(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_alphabetic_words": count_matching_items(words, r"\p{L}"),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_items(lines, r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_items(lines, r"(?:\.\.\.|…)\s*+$"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


_RATIOS = {
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "alphabetic_word_ratio": ("n_alphabetic_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _is_violated(rule: Rule) -> Column:
    value = F.col(rule.measure)
    return (F.col("n_words") >= rule.from_words) & (
        (value < F.lit(rule.least)) | (value > F.lit(rule.most))
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per input row: doc_id, all counts and ratios, failed (the out-of-bounds metrics) and kept.

    A rule can reference any count or ratio. Words are split on ASCII whitespace; lines are split on line feeds and
    counted only if they contain a word. Null or empty text has counts of 0 and null ratios; a null ratio never
    violates a rule. Bounds are inclusive. Rows are evaluated independently, regardless of doc_id, with no shuffle.
    """
    text = F.col("text")
    split_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    split_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = bind_once(
        split_words,
        lambda words: bind_once(
            split_lines,
            lambda lines: _compute_text_counts(text, words, lines, stop_words),
        ),
    )
    failed = F.array_compact(
        F.array(*(F.when(_is_violated(rule), rule.measure) for rule in rules))
    )
    # ``inline`` makes a downstream filter reuse the counts instead of recomputing them for each rule.
    counts_df = texts(docs).select("doc_id", F.inline(F.array(counts)))
    metrics_df = counts_df.withColumns(
        {name: F.try_divide(*operands) for name, operands in _RATIOS.items()}
    )
    return metrics_df.withColumn("failed", failed.cast("array<string>")).withColumn(
        "kept", F.size("failed") == 0
    )
