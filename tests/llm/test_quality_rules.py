from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, size, when

from stallworks.llm.quality_rules import (
    Rule,
    apply_rules,
    filter_by_rules,
    first_failure,
    order_rules,
    plan_cascade,
    standard_rules,
    text_metrics,
)
from stallworks.llm.queries import quality_rule_results
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connect_to_corpus,
    documents,
    load_document_texts,
    make_documents_df,
    prose,
    uses_python_udf,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows

CLEAN = prose(1, 200)

# Deliberately low-quality texts, keyed by the rule each one violates.
JUNK = {
    "few_words": prose(2, 49),
    "repeats_words": f"{prose(3, 40)} {prose(3, 40)}",
    "repeats_lines": "read more about it here\n" * 30,
    "many_symbols": " | ".join(CLEAN.split()),
    "odd_word_length": " ".join(word * 6 for word in CLEAN.split()),
    "few_letters": " ".join(str(number * 7919) for number in range(100)),
    "many_capitals": CLEAN.upper(),
}


def measured(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=length % 60)) for length in range(400)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        *JUNK.values(),
        "a a a",
        "a a a a",
        prose(4, 100_000),
    ]
    metrics_df = documents(spark, texts).select("doc_id", text_metrics(col("text")))
    assert dict(metrics_df.collect()) == dict(enumerate(map(measured, texts)))


def test_each_rule_rejects_violations_and_accepts_clean_text(spark):
    for rule in standard_rules():
        docs = documents(spark, [CLEAN, JUNK[rule.name]])
        result_df = docs.select("doc_id", first_failure(col("text"), [rule]))
        assert_same_rows(result_df, [(0, None), (1, rule.name)])


def test_rules_short_circuit_after_first_failure(spark):
    length_rule = Rule("short", lambda text, _: F.length(text) < 4, needs_words=False)
    raising_rule = Rule(
        "touchy", lambda _, tokens: when(size(tokens) < 2, raise_error("met")) == "x"
    )
    docs = documents(spark, ["ab", "ab cd"])
    assert_same_rows(
        docs.select(first_failure(docs.text, [length_rule, raising_rule])),
        [("short",), (None,)],
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    slow, cheap, redundant, noop = (
        Rule(name, None) for name in ("slow", "cheap", "same", "idle")
    )
    seconds = {slow: 10.0, redundant: 1.5, noop: 0.5, cheap: 1.0}
    rejected = {
        slow: set(range(60)),
        redundant: set(range(20)),
        noop: set(),
        cheap: set(range(20)),
    }
    ordered = [
        (step.rule, step.rejection) for step in order_rules(seconds, rejected, 100)
    ]
    assert ordered == [(cheap, 0.2), (slow, 0.5), (noop, 0.0), (redundant, 0.0)]


def test_cascade_starts_with_most_selective_rule_in_sample(spark):
    docs = documents(spark, [CLEAN, JUNK["many_capitals"]] * 200)
    first, *remaining = plan_cascade(docs, standard_rules(), sample_rows=100)
    assert first.rule.name == "many_capitals" and 0.3 < first.rejection < 0.7
    assert [step.seconds for step in remaining] == sorted(
        step.seconds for step in remaining
    )


def test_edge_case_rows(spark):
    clean_rows = [
        (20, prose(5, 60_000, 10**7)),
        (21, CLEAN),
        (21, CLEAN),
        (None, prose(6, 50)),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *clean_rows]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "kept", "failed_rule", "id", "words"
    )
    result_df = apply_rules(docs)
    assert result_df.columns == docs.columns and not uses_python_udf(result_df)
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], row in clean_rows) for row in rows],
    )
    assert_same_rows(
        filter_by_rules(docs), [(*row, *docs.columns[2:]) for row in clean_rows]
    )


def test_empty_input(spark):
    assert apply_rules(documents(spark, [])).isEmpty()


def test_query_matches_reference_metrics_and_quality_labels(spark, sample_dir):
    texts = load_document_texts(sample_dir)
    labels = dict(
        connect_to_corpus(sample_dir)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    results = quality_rule_results(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        n: measured(t) for n, t in texts.items()
    }
    assert not any(row.kept for row in results if row.base_failed)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert (
        confusion_matrix[1, False]
        == confusion_matrix[0, True]
        == 0
        < confusion_matrix[0, False]
    )
