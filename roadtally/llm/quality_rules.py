"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Each text is evaluated independently and in full, so the job is a single scan with no shuffle or Python UDF.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    window_hashes,
    split_words,
)


@dataclass(frozen=True)
class Rule:
    """Requires ``count``, divided by ``per`` if given, to be between ``low`` and ``high`` inclusive.

    Ratios are unreliable for very short texts, so texts with fewer than ``from_words`` words are exempt.
    """

    name: str
    count: str
    per: str | None = None
    low: float = -inf
    high: float = inf
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


RULES = (
    Rule("length", "n_words", low=10),
    Rule("repetition", "n_repeat_words", "n_words", high=0.2),
    Rule("word_length", "word_chars", "n_words", low=3, high=10, from_words=50),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.5),
    Rule("stop_words", "n_stop_words", "n_words", low=0.03, from_words=50),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3, from_words=50),
)

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las los no para por que se un una y
    """.split())

REPEAT_WINDOW = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"\A\s*[-*•‣◦]"


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_counts`` metrics, ``broken_rules`` (failed rule names) and ``kept`` (true if none failed).

    Each row is evaluated independently using only ``text``, so duplicate rows are preserved. Null text is
    treated as empty, with all counts 0. A 0/0 ratio never fails a rule. Existing columns with the same names
    as the outputs are replaced.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return counts.withField("broken_rules", F.array_compact(failed_rules))

    # Use a generator instead of selecting struct fields, so downstream filters don't recompute the counts per field.
    results = F.inline(
        F.transform(F.array(text_counts(text_or_empty(), stop_words)), evaluate_rules)
    )
    output_columns = docs.select(results).columns
    return (
        docs.drop(*output_columns)
        .select("*", results)
        .withColumn("kept", F.size("broken_rules") == 0)
    )


def passes_rules(
    rules: Sequence[Rule] = RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a predicate equivalent to ``kept``, for filtering without changing any columns."""

    def passes_all(counts: Column) -> Column:
        return ~F.array_max(
            F.array(F.lit(False), *(rule.is_broken(counts) for rule in rules))
        )

    return let(text_counts(text_or_empty(), stop_words), passes_all)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all the counts that rules can reference.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts duplicates of
    earlier lines. ``n_repeat_words`` counts the words inside any five-word window that occurs more than once.
    """

    def compute_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        nonblank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            split_words(text),
            lambda words: let(
                nonblank_lines, lambda lines: compute_counts(text, words, lines)
            ),
        )

    return let(text, split_and_count)


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, skipping the sort and comparison if all window hashes are distinct."""

    def build_window(_: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_repeats(hashes: Column) -> Column:
        starts = let(
            F.sort_array(F.transform(hashes, build_window)), _repeated_window_starts
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(starts, _count_covered_words)
        )

    return let(window_hashes(words, REPEAT_WINDOW), count_repeats)


def _repeated_window_starts(sorted_windows: Column) -> Column:
    def equals_neighbour(window: Column, index: Column) -> Column:
        return window["words"].isin(
            *(F.get(sorted_windows, index + step)["words"] for step in (-1, 1))
        )

    return F.sort_array(F.filter(sorted_windows, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda acc, count: acc + count)
