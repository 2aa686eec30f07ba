"""Quality rules: fixed base rules, followed by a decision list learned from labelled statistics.

Statistics and rules are row-level column expressions, so evaluating a corpus is a single scan
inside the JVM. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.evaluation import evaluate_once
from dealmeter.llm.corpus import sample_labelled, uniform_hash, text_or_empty
from dealmeter.llm.decision_lists import Example, Rule, first_match, learn_rules

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000
) -> list[Rule]:
    """Learn rejection rules from at most ``max_labelled`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels and texts shorter
    than ``MIN_WORDS`` are ignored. Returns no rules unless both classes are present.
    """
    sample = sample_labelled(
        docs.select("doc_id", "text"), labels, "quality", max_labelled
    )
    rows = compute_text_statistics(sample).select(
        uniform_hash(1), "n_words", "label", F.struct(*_ratios())
    )
    return learn_rules(
        [
            Example(ratios.asDict(), is_target=label == 0)
            for _, n_words, label, ratios in sorted(rows.collect())
            if n_words >= MIN_WORDS
        ]
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate each full ``text`` against the base rules and then the learned rules.

    Returns one row per input row: ``doc_id``, the ``COUNT_COLUMNS`` from
    ``compute_text_statistics``, ``base_failed`` (too few words, or over half of them in repeated
    trigrams), ``kept`` and ``rejected_by`` (the first matching learned rule).

    Null or empty texts have zero counts and fail. Values equal to a threshold do not exceed it.
    Null and duplicate ids pass through unchanged. Empty input produces an empty result.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = compute_text_statistics(docs.select("doc_id", "text")).withColumn(
        "rejected_by", first_match(rules)
    )
    passes_rules = ~base_failed & F.col("rejected_by").isNull()
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "rejected_by",
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with count columns and the ratio features available to rules.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    words, lines = F.col("words"), F.col("lines")
    trigrams = F.transform(
        F.slice(words, 3, F.array_size(words)),
        lambda third_word, i: F.concat_ws(" ", words[i], words[i + 1], third_word),
    )
    counts = {
        "n_words": F.array_size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_chars("[#*$%&|<>]"),
        "n_lines": F.array_size(lines),
        "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("ranked")),
    }
    return (
        docs.withColumn("text", text_or_empty())
        .withColumn(
            "words", evaluate_once(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("phrases", trigrams)
        .withColumn(
            "ranked", evaluate_once(_sort_phrases_if_repeated(F.col("phrases")))
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .select(
            *docs.drop("text").columns,
            *COUNT_COLUMNS,
            *(ratio.alias(name) for name, ratio in _ratios().items()),
        )
    )


def _ratios() -> dict[str, Column]:
    def safe_divide(numerator: Column, denominator_col: str) -> Column:
        return numerator / F.greatest(F.col(denominator_col), F.lit(1))

    return {
        "mean_word_length": safe_divide(F.col("word_chars"), "n_words"),
        "symbols_per_word": safe_divide(F.col("n_symbols"), "n_words"),
        "repeat_word_share": safe_divide(F.col("n_repeat_words"), "n_words"),
        "dup_line_share": safe_divide(F.col("n_dup_lines"), "n_lines"),
        "words_per_line": safe_divide(F.col("n_words"), "n_lines"),
        "capital_share": safe_divide(_count_chars(r"\p{Lu}"), "word_chars"),
        "digit_share": safe_divide(_count_chars("[0-9]"), "word_chars"),
        "stops_per_word": safe_divide(_count_chars("[.!?]"), "n_words"),
    }


def _count_chars(character_class: str) -> Column:
    return F.regexp_count("text", F.lit(character_class))


def _sort_phrases_if_repeated(phrases: Column) -> Column:
    """Sort (phrase, position) pairs so duplicates are adjacent; return null if there are none."""
    indexed = F.transform(
        phrases, lambda phrase, i: F.struct(phrase.alias("phrase"), i.alias("place"))
    )
    return F.when(
        F.array_size(F.array_distinct(phrases)) < F.array_size(phrases),
        F.sort_array(indexed),
    )


def _count_words_in_repeats(sorted_phrases: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["phrase"].isin(
            F.get(sorted_phrases, i - 1)["phrase"],
            F.get(sorted_phrases, i + 1)["phrase"],
        )

    starts = F.filter(sorted_phrases, is_duplicate)["place"]
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.coalesce(F.array_size(F.array_distinct(positions)), F.lit(0))
