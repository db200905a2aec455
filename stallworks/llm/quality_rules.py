"""Heuristic quality rules, run as a cascade that short-circuits on the first failure.

All rules are native Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from stallworks.llm.frames import text_or_empty
from stallworks.llm.words import WORD, split_words
from stallworks.scratch import materialize

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 3

# Timings below this threshold are measurement noise and are treated as equal.
MIN_RULE_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects a text when `fails(text, words)` is true; null counts as false.

    If `needs_words` is false, the rule may run before the text is split and get None for `words`.
    """

    name: str
    fails: Callable[[Column, Column | None], Column]
    needs_words: bool = True


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among the texts that reach it."""

    rule: Rule
    seconds: float
    rejection: float


def word_characters(text: Column) -> Column:
    """Count the code points in a text, excluding `WHITE_SPACE`."""
    return F.length(_remove_characters(text, WHITE_SPACE)).cast("long")


def symbol_count(text: Column) -> Column:
    """Count the characters of a text that are in `SYMBOLS`."""
    return (octet_length(text) - octet_length(_remove_characters(text, SYMBOLS))).cast(
        "long"
    )


def repeated_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _let(_non_blank_lines(text), _duplicate_count)


def repeated_words(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting makes duplicates adjacent, which keeps long texts cheap. All n-grams are sorted by
    hash, and only those with matching hashes are sorted again by their words.
    """

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *_window(words, start, ngram_size))
        return struct(ngram.alias("words"), start.alias("start"))

    def pack_hash_and_start(start: Column) -> Column:
        return (
            shiftleft(F.hash(*_window(words, start, ngram_size)).cast("long"), 32)
            + start
        )

    def word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + ngram_size - 1)

    candidates = _items_with_duplicate_key(
        transform(_window_starts(words, ngram_size), pack_hash_and_start),
        lambda n: shiftright(n, 32),
    )
    starts = array_distinct(
        transform(candidates, lambda n: n.bitwiseAND(2**32 - 1).cast("int"))
    )
    duplicates = _items_with_duplicate_key(
        transform(starts, build_ngram), lambda ngram: ngram["words"]
    )
    return _size(array_distinct(flatten(transform(duplicates, word_positions))))


def standard_rules(
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_symbols_per_word: float = 0.25,
    mean_word_length: tuple[float, float] = (2.0, 15.0),
    min_letter_ratio: float = 0.5,
    max_uppercase_ratio: float = 0.5,
) -> list[Rule]:
    """Build the default rules on word count, repetition, symbols, word length, letters and case."""
    min_length, max_length = mean_word_length

    def has_too_few_words(_: Column, words: Column) -> Column:
        return size(words) < min_words

    def has_too_many_repeated_words(_: Column, words: Column) -> Column:
        limit = max_repeated_percent * _size(words)
        may_fail = 100 * _repeated_words_upper_bound(words) > limit
        return when(may_fail, 100 * repeated_words(words) > limit)

    def has_too_many_repeated_lines(text: Column, _: None) -> Column:
        def exceeds_repetition_limit(lines: Column) -> Column:
            deduped_length, total_length = (
                F.length(concat_ws("", c)) for c in (array_distinct(lines), lines)
            )
            return (
                100.0 * deduped_length < (100.0 - max_repeated_percent) * total_length
            )

        return _let(_non_blank_lines(text), exceeds_repetition_limit)

    def has_too_many_symbols(text: Column, words: Column) -> Column:
        return symbol_count(text) > max_symbols_per_word * size(words)

    def has_abnormal_word_length(text: Column, words: Column) -> Column:
        mean = try_divide(word_characters(text), size(words))
        return _let(mean, lambda length: ~length.between(min_length, max_length))

    def has_too_few_letters(text: Column, _: None) -> Column:
        non_letter_count = _matched_length(text, r"[^\p{L}\p{M}\s]+")
        return non_letter_count > (1 - min_letter_ratio) * word_characters(text)

    def has_too_much_uppercase(text: Column, _: None) -> Column:
        return _matched_length(
            text, r"\p{Lu}+"
        ) > max_uppercase_ratio * word_characters(text)

    return [
        Rule("few_words", has_too_few_words),
        Rule("repeats_words", has_too_many_repeated_words),
        Rule("repeats_lines", has_too_many_repeated_lines, needs_words=False),
        Rule("many_symbols", has_too_many_symbols),
        Rule("odd_word_length", has_abnormal_word_length),
        Rule("few_letters", has_too_few_letters, needs_words=False),
        Rule("many_capitals", has_too_much_uppercase, needs_words=False),
    ]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    sample_rows: int = 1000,
    text_column: str = "text",
) -> DataFrame:
    """Evaluate the rules on each text, adding `failed_rule` (the first failure) and `kept`.

    `rules` defaults to `standard_rules()` and is ordered by `plan_cascade`. The order is based on
    timings, so it can vary between runs. It affects the cost and which of several failed rules is
    reported, but never `kept`.

    Null texts are treated as empty strings, which fail the minimum word count. Long texts are not
    truncated. Rows are evaluated independently, so duplicates get the same result and nulls in
    other columns have no effect. Existing columns with the output names are overwritten. Empty
    input returns an empty DataFrame.
    """
    # The explode blocks predicate pushdown, so filtering on the result won't rerun the cascade.
    failure = explode(array(_cascade(docs, rules, sample_rows, text_column)))
    return docs.withColumn("failed_rule", failure).withColumn(
        "kept", isnull("failed_rule")
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    sample_rows: int = 1000,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `apply_rules` marks as `kept`, with their columns unchanged."""
    return docs.where(_cascade(docs, rules, sample_rows, text_column).isNull())


def first_failure(
    text: Column, rules: Sequence[Rule], words: Column | None = None
) -> Column:
    """Return the name of the first rule the text fails, or null. Later rules are not evaluated.

    The text is split into words once, at the first rule that needs them.
    """
    if not rules:
        return lit(None).cast("string")
    rule = rules[0]
    if rule.needs_words and words is None:
        return _let(
            split_words(text), lambda word_array: first_failure(text, rules, word_array)
        )
    next_failure = first_failure(text, rules[1:], words)
    return when(rule.fails(text, words), rule.name).otherwise(next_failure)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = 1000,
    text_column: str = "text",
) -> list[RuleEstimate]:
    """Order the rules by cost and selectivity, profiled on about `sample_rows` texts."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = docs.select(text_or_empty(text_column).alias("text")).sample(
        fraction, seed=0
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    with_ids = texts.repartition(min(cores, 8)).withColumn(
        "id", monotonically_increasing_id()
    )
    sample = materialize(with_ids)

    def profile_rule(rule: Rule) -> tuple[float, set[int]]:
        rejected = sample.where(first_failure(col("text"), [rule]).isNotNull()).select(
            "id"
        )
        start_time = time.perf_counter()
        ids = {row.id for row in rejected.collect()}
        return time.perf_counter() - start_time, ids

    noop_rule = Rule("idle", lambda text, _: octet_length(text) < 0, needs_words=False)
    overhead = min(profile_rule(noop_rule)[0] for _ in range(2))
    profiles = {rule: profile_rule(rule) for rule in rules}
    seconds = {
        rule: max(elapsed - overhead, MIN_RULE_SECONDS)
        for rule, (elapsed, _) in profiles.items()
    }
    return order_rules(
        seconds, {rule: ids for rule, (_, ids) in profiles.items()}, sample.count()
    )


def order_rules(
    seconds: Mapping[Rule, float],
    rejected_ids: Mapping[Rule, set[int]],
    sample_size: int,
) -> list[RuleEstimate]:
    """Greedily order the rules by how many of the remaining texts they reject per second."""
    pending, dropped_ids, estimates = dict(seconds), set(), []
    while pending:
        best = max(
            pending,
            key=lambda r: (
                len(rejected_ids[r] - dropped_ids) / seconds[r],
                -seconds[r],
            ),
        )
        rejection_rate = len(rejected_ids[best] - dropped_ids) / max(
            sample_size - len(dropped_ids), 1
        )
        estimates.append(RuleEstimate(best, pending.pop(best), rejection_rate))
        dropped_ids |= rejected_ids[best]
    return estimates


def text_metrics(text: Column) -> Column:
    """Return a struct of the counts underlying the rules, for reporting and threshold tuning."""
    return _let(
        split_words(text),
        lambda words: struct(
            _size(words).alias("n_words"),
            word_characters(text).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _cascade(
    docs: DataFrame, rules: Sequence[Rule] | None, sample_rows: int, text_column: str
) -> Column:
    rules = standard_rules() if rules is None else rules
    ordered = [
        estimate.rule
        for estimate in plan_cascade(docs, rules, sample_rows, text_column)
    ]
    return first_failure(text_or_empty(text_column), ordered)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Otherwise Spark recomputes it per lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _size(items: Column) -> Column:
    return size(items).cast("long")


def _duplicate_count(items: Column) -> Column:
    return _size(items) - _size(array_distinct(items))


def _inclusive_range(first: int, last: Column) -> Column:
    """Return the integers `first` through `last`; empty, not descending, if `last < first`."""
    return when(last >= first, sequence(lit(first), last)).otherwise(array())


def _window_starts(words: Column, ngram_size: int) -> Column:
    return _inclusive_range(0, size(words) - ngram_size)


def _window(words: Column, start: Column, ngram_size: int) -> list[Column]:
    return [words[start + offset] for offset in range(ngram_size)]


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items with a duplicate `key`, some twice. Sorting `items` must order them by key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = _inclusive_range(1, size(sorted_items) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: key(sorted_items[i]) == key(sorted_items[i - 1])
        )
        return flatten(
            transform(
                duplicate_indices, lambda i: array(sorted_items[i - 1], sorted_items[i])
            )
        )

    return _let(sort_array(items), find_adjacent_duplicates)


def _repeated_words_upper_bound(words: Column) -> Column:
    """Upper-bound `repeated_words` without sorting: each duplicate adds at most two n-grams."""
    starts = _window_starts(words, REPEAT_WINDOW)
    hashes = transform(
        starts, lambda start: F.hash(*_window(words, start, REPEAT_WINDOW))
    )
    return 2 * REPEAT_WINDOW * _let(hashes, _duplicate_count)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _matched_length(text: Column, pattern: str) -> Column:
    return F.length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _remove_characters(text: Column, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character))
    return text
