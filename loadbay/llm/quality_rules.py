"""Quality rules, applied as a cascade that stops at the first rule that rejects a document.

The rules are tried on a sample and put in the order of their rejections per unit of cost, which
is the cheapest order for independent rules. The order never changes which documents are kept.
Everything is a built-in expression, and the documents are not shuffled.

A word is a run of characters between ASCII white space. A null text has no words.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import (
    cached,
    first_match,
    named,
    with_column_evaluated_once,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 5
SAMPLE_ROWS = 1000

# Differences in a job's time below this are noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class QualityRule:
    """`rejects` gets the text and the measures of `measures_of` by name. A null verdict rejects nothing."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """What a rule did on the sample."""

    rule: QualityRule
    seconds: float
    rejected_share: float


TOO_SHORT = QualityRule("too_short", lambda of: of["n_words"] < 10)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda of: 100 * of["n_repeat_words"] > 20 * of["n_words"]
)
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("repeated_lines", lambda of: 2 * of["n_dup_lines"] > of["n_lines"]),
    QualityRule("many_symbols", lambda of: 4 * of["n_symbols"] > of["n_words"]),
    QualityRule(
        "odd_word_lengths",
        lambda of: ~of["word_chars"].between(2 * of["n_words"], 20 * of["n_words"]),
    ),
    QualityRule("mostly_capitals", lambda of: 2 * of["n_capitals"] > of["word_chars"]),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, and in `rejected_by` the first rule of the cascade that rejects the document.

    The measures named in `report` are added too. They are computed for every document, and once
    only, so rules on them cost nothing more. Each row is judged alone: copies share their verdict.
    """
    estimates = estimate_rules(documents, rules, report, sample_rows)
    measured, measures = _with_metrics(documents, report)
    rejected_by = first_match(
        (estimate.rule.rejects(measures), estimate.rule.name) for estimate in estimates
    )
    judged = with_column_evaluated_once(
        measured, "rejected_by", rejected_by.cast("string")
    )
    added = [*report, "rejected_by", "kept"]
    others = [
        F.col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added
    ]
    return judged.withColumn("kept", F.isnull("rejected_by")).select(*others, *added)


def passing(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The documents that no rule rejects, unchanged."""
    wrapped = documents.select(
        "text", F.struct(*map(named, documents.columns)).alias("original")
    )
    return (
        apply_rules(wrapped, rules, sample_rows=sample_rows)
        .filter("kept")
        .select("original.*")
    )


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Time each rule on about `sample_rows` random documents, and list them in the order of the cascade."""
    share = min(1.0, sample_rows / max(documents.count(), 1))
    measured, measures = _with_metrics(
        documents.select("text").sample(share, seed=0), report
    )
    # The sample lies in one task, so that the times are those of the rules and not of the scheduling.
    with cached(measured.drop("document").repartition(1)) as sample:

        def trial(rejects: Column) -> tuple[float, float]:
            started = time.perf_counter()
            rejected_share = sample.agg(F.avg(F.when(rejects, 1).otherwise(0))).first()[
                0
            ]
            return time.perf_counter() - started, rejected_share or 0.0

        sample.count()
        overhead = min(trial(F.isnull("text"))[0] for _ in range(2))
        trials = [(rule, *trial(rule.rejects(measures))) for rule in rules]
    estimates = [
        RuleEstimate(rule, max(seconds - overhead, _MIN_SECONDS), share)
        for rule, seconds, share in trials
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )


def build_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """What rules can ask about a text. A measure is computed only if a rule that uses it is reached."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": _bind_once(lines, _count_duplicates),
        "n_repeat_words": F.when(
            F.size(words) > NGRAM_SIZE, _count_repeated_ngram_words(words)
        ).otherwise(0),
    }
    return {name: value.cast("long") for name, value in measures.items()}


def _with_metrics(
    documents: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with their words and reported measures, and every measure as an expression over that."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = documents.select(
        F.struct(*map(named, documents.columns)).alias("document"), text
    )
    rows = with_column_evaluated_once(
        rows, "words", F.regexp_extract_all("text", F.lit(WORD), 0)
    )
    measures = build_text_metrics(F.col("text"), F.col("words"))
    if report:
        rows = rows.select(
            "*",
            F.inline(
                F.array(F.struct(*(measures[name].alias(name) for name in report)))
            ),
        )
    return rows, measures | {name: F.col(name) for name in ("text", *report)}


def _count_repeated_ngram_words(words: Column) -> Column:
    """Most texts repeat no window, which a hash set shows. Only the others are sorted to find where.

    Windows are compared by 64-bit hashes, three times as fast as by their text. In a text of
    20,000 words, two different ones collide once in a hundred billion times.
    """
    starts = F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE)

    def windows_of(hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(hashes[start + i] for i in range(NGRAM_SIZE))),
        )

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(repeats: Column) -> Column:
        fresh = F.transform(
            repeats,
            lambda start, i: F.least(F.get(repeats, i + 1) - start, F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, count: total + count)

    def count(windows: Column) -> Column:
        ordered = F.sort_array(
            F.arrays_zip(windows.alias("window"), starts.alias("start"))
        )
        covered = _bind_once(_bind_once(ordered, starts_of_repeats), words_covered)
        return F.when(_count_duplicates(windows) > 0, covered).otherwise(0)

    return _bind_once(
        _bind_once(F.transform(words, lambda word: F.xxhash64(word)), windows_of), count
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """`function(value)`, with the value computed once however often the function mentions it."""
    return F.transform(F.array(value), function)[0]
