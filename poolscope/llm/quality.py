"""Weakly supervised text quality scoring using only built-in Spark functions.

Each rule is a labeling function that checks a few text statistics and votes good, votes bad or abstains. A
``LabelModel`` estimates each rule's accuracy from the votes across the corpus and combines them into a probability.
Unlike a filter that requires every rule to pass, this keeps a single noisy rule from rejecting a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from poolscope.llm.columns import let, text_of, with_fields
from poolscope.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from poolscope.session import stage

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A labeling rule defined by two SQL predicates on the ``with_signals`` columns. Abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


# A single phone number can skew the letter ratios of a short text, so those rules need a minimum length to vote bad.
RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
        "try_divide(word_chars, n_words) BETWEEN 3.5 AND 7",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_letters = 0 OR n_words >= 30 AND n_letters < 0.7 * word_chars",
        "n_letters > 0.9 * word_chars",
    ),
    Rule(
        "letterless",
        "n_words >= 30 AND n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule(
        "short_words",
        "n_words >= 20 AND n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.1 * n_letters"),
    Rule(
        "line_ends", "n_closed_lines <= 0.3 * n_lines", "n_closed_lines > 0.9 * n_lines"
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule("stutter", "n_echo_words > 0.3 * n_words", "n_echo_words < 0.05 * n_words"),
)


def assess_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Fit a label model on all rows and return each row's ``doc_id``, signals and ``with_quality`` columns.

    Each text is read once, in full; other columns are ignored. Null and duplicate IDs are preserved, and duplicate
    texts all contribute votes. Null or empty texts have all-zero signals, which the default rules vote bad on. Empty
    input returns an empty DataFrame.
    """
    signals = stage(with_signals(docs.select("doc_id", "text")).drop("text"), "signals")
    return with_quality(
        signals, LabelModel.fit(signals, [rule.vote() for rule in rules]), rules
    )


def with_quality(
    signals: DataFrame, model: LabelModel, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``quality`` (the probability that the text is good) and ``objections`` (names of rules that vote bad)."""
    objections = array_compact(
        array(*(when(rule.vote() == BAD, rule.name) for rule in rules))
    )
    quality = model.probability([rule.vote() for rule in rules])
    return signals.withColumns({"quality": quality, "objections": objections})


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the text statistics used by the rules. Words are split on ASCII whitespace, and blank lines are ignored.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines that duplicate an earlier line,
    ``n_repeat_words`` words covered by repeated five-word windows, ``n_echo_words`` words equal to the previous
    word, ``n_closed_lines`` lines ending in terminal punctuation, and ``n_short_words`` words of one to three
    letters (a proxy for function words).
    """

    def build_signals(text: Column, words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": _count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_lines": size(lines),
            "n_closed_lines": size(F.filter(lines, _ends_a_sentence)),
            "n_letters": word_chars - _count_matches(text, r"[^\p{L}\s\p{M}]"),
            "n_capitals": _count_matches(text, r"\p{Lu}"),
            "n_letterless_words": size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_short_words": size(
                F.filter(
                    words, lambda word: (length(word) <= 3) & ~word.rlike(r"\P{L}")
                )
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def extract_signals(text: Column) -> Column:
        all_words = array_remove(split(text, r"\s+"), "")
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: build_signals(text, words, lines)
            ),
        )

    return with_fields(docs, let(text_of("text"), extract_signals))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _ends_a_sentence(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r\"')»”"))
    return greatest(*(trimmed.endswith(mark) for mark in ".!?…。！？"))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, using 64-bit hashes because they are far cheaper to build and sort than text."""

    def hash_windows(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes) - REPEAT_WINDOW + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )

    window_hashes = let(transform(words, lambda word: xxhash64(word)), hash_windows)
    return when(
        size(words) > REPEAT_WINDOW, let(window_hashes, _covered_by_repeats)
    ).otherwise(0)


def _covered_by_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Most texts have none, so a hash-based distinct check lets them skip the sort.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                get(ordered, index - 1)["hash"], get(ordered, index + 1)["hash"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    width = lit(REPEAT_WINDOW)
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
