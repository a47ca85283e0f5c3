import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loadbay.llm import quality_rules
from loadbay.llm.quality_rules import QualityRule, apply_rules, estimate_rules, passing
from tests.helpers import assert_rows_equal, make_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = re.findall(quality_rules.WORD, text)
    lines = [line for line in text.split("\n") if re.search(quality_rules.WORD, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "b ", "a\n", "<#> "], k=length))
            for length in range(60)
        ),
    ]
    result_df = apply_rules(
        documents(spark, texts), [quality_rules.TOO_SHORT], report=METRIC_COLUMNS
    )
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(n, *compute_expected_metrics(text or "")) for n, text in enumerate(texts)],
    )


def test_valid_rows_pass_unchanged_without_python_udfs_or_shuffle(spark):
    rng = random.Random(2)
    valid_rows = [(doc_id, prose(rng, 80)) for doc_id in (1, None, 1)] * 2
    invalid_rows = [
        (9, text)
        for text in (None, "", "too short", *(junk(rng, 50) for _ in range(12)))
    ]
    valid_df = passing(
        with_conflicting_columns(
            make_df(spark, SCHEMA, *valid_rows, *invalid_rows), "kept", "n_words"
        )
    )
    assert_rows_equal(
        valid_df,
        with_conflicting_columns(
            make_df(spark, SCHEMA, *valid_rows), "kept", "n_words"
        ),
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(valid_df))


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_expensive(predicate):
        return lambda cols: (
            F.length(F.sha2(F.repeat(cols["text"], 200_000), 256)) > 0
        ) & predicate(cols)

    reject_half = QualityRule("half", lambda cols: cols["n_words"] > 1)
    rules = [
        QualityRule("never", lambda cols: cols["n_words"] < 0),
        QualityRule("half, slowly", make_expensive(reject_half.rejects)),
        reject_half,
    ]
    estimates = estimate_rules(documents(spark, ["one", "two words"] * 150), rules)
    assert [(e.rule.name, e.rejected_share) for e in estimates] == [
        ("half", 0.5),
        ("half, slowly", 0.5),
        ("never", 0),
    ]


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    rules = [
        quality_rules.TOO_SHORT,
        QualityRule("trap", lambda cols: F.raise_error("reached").isNull()),
    ]
    monkeypatch.setattr(
        quality_rules,
        "estimate_rules",
        lambda *_: [quality_rules.RuleEstimate(r, 1, 1) for r in rules],
    )
    assert_rows_equal(
        apply_rules(documents(spark, ["short"]), rules),
        [(0, "short", "too_short", False)],
    )


def test_handles_empty_input_and_empty_rule_list(spark):
    assert passing(documents(spark, [])).isEmpty()
    assert passing(documents(spark, [None]), []).count() == 1
