"""Apply quality rules as a cascade that short-circuits at the first rule a document fails.

Each rule is profiled on a sample, and the rules are ordered greedily by how many of the remaining
documents they reject per second. All rules are evaluated in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import expressions
from clickloom.llm.expressions import let

# A rule is a predicate over the named metrics, ``text`` and ``words``. True means the document is rejected.
Rule = Callable[[Mapping[str, Column]], Column]

RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "word_length": lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(
        3, 10
    ),
    "shouting": lambda m: 100 * m["n_upper_words"] > 40 * m["n_words"],
    "few_letters": lambda m: 100 * m["n_letter_words"] < 70 * m["n_words"],
    "bullet_lines": lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"],
    "cut_off_lines": lambda m: 100 * m["n_ellipsis_lines"] > 30 * m["n_lines"],
}


@dataclass(frozen=True)
class CascadeStep:
    """Sample statistics for one rule in the cascade: documents reaching it, documents rejected and evaluation time."""

    name: str
    reached: int
    rejected: int
    seconds: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``kept`` and ``rejected_by`` (the first failed rule).

    Reported metrics are computed for every document. Other metrics are computed only when the cascade
    reaches a rule that needs them. The sample only determines rule order, so it can affect
    ``rejected_by`` for a document that fails several rules, but never ``kept``.

    Returns one row per input row, regardless of id. Null and empty texts have zero words, texts are
    never truncated, a rule that evaluates to null does not reject the document, and empty input
    produces empty output.
    """
    steps = plan_cascade(docs, rules, report, sample_rows)
    metrics_df, metrics = _with_metrics(expressions.texts(docs), report)
    rejections = [F.when(rules[step.name](metrics), step.name) for step in steps]
    # Emit the result through a generator so that downstream filters do not re-evaluate the rules.
    evaluated = metrics_df.select(
        "doc_id",
        *report,
        F.explode(F.array(F.coalesce(*rejections))).alias("rejected_by"),
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Order rules by rejections per second on about ``sample_rows`` rows; break ties by lower cost, then input order."""
    fraction = sample_rows / max(docs.count(), 1)
    sample = expressions.texts(docs).sample(min(fraction, 1.0), seed=0)
    metrics_df, metrics = _with_metrics(sample, report)
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    trials = [
        F.struct(
            clock.alias("began"),
            rule(metrics).eqNullSafe(True).alias("rejects"),
            clock.alias("ended"),
        )
        for rule in rules.values()
    ]
    nanos = [
        F.sum(F.expr(f"trials[{i}].ended - trials[{i}].began"))
        for i in range(len(rules))
    ]
    timed = metrics_df.select(F.array(*trials).alias("trials"))
    outcomes = (
        timed.groupBy("trials.rejects")
        .agg(F.count("*").alias("n"), F.array(*nanos).alias("nanos"))
        .collect()
    )

    def build_step(i: int, name: str) -> CascadeStep:
        rejected = sum(outcome.n for outcome in outcomes if outcome.rejects[i])
        seconds = sum(outcome.nanos[i] for outcome in outcomes) / 1e9
        return CascadeStep(
            name, sum(outcome.n for outcome in outcomes), rejected, seconds
        )

    remaining_rules = dict(enumerate(rules))
    steps = []
    while remaining_rules:
        candidates = {i: build_step(i, name) for i, name in remaining_rules.items()}
        best = max(
            candidates,
            key=lambda i: (
                candidates[i].rejected / max(candidates[i].seconds, 1e-9),
                -candidates[i].seconds,
            ),
        )
        steps.append(candidates[best])
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
        del remaining_rules[best]
    return steps


def _with_metrics(
    df: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with ``words`` and the reported metrics, and a mapping of all metrics to columns or expressions."""
    metrics = _build_metrics(F.col("text"), F.col("words"))
    tokenised = df.withColumn(
        "words", F.explode(F.array(expressions.words(F.col("text"))))
    )
    metrics_df = tokenised.select("*", *(metrics[name].alias(name) for name in report))
    return metrics_df, metrics | {
        name: F.col(name) for name in ("text", "words", *report)
    }


def _build_metrics(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(expressions.WORD))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda items: F.size(items) - F.size(F.array_distinct(items))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_upper_words": count_matches(r"\p{Lu}{2,}+\S*"),
        "n_letter_words": count_matches(r"\p{L}\S*"),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Duplicates are found by sorting twice: a fast pass over all n-grams, each packed into one integer
    as a hash and a position, then an exact pass over the text of the few with matching hashes.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(ngram_size)]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def matches_neighbour(ordered: Column, item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(ordered, i - 1))) | (
                key(item) == key(F.get(ordered, i + 1))
            )

        return let(
            F.sort_array(items),
            lambda ordered: F.filter(
                ordered, lambda item, i: matches_neighbour(ordered, item, i)
            ),
        )

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("window"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    hashed = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 31).bitwiseOR(pos)
    )
    candidates = find_duplicates(hashed, lambda packed: F.shiftright(packed, 31))
    duplicates = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda item: item["window"]
    )
    covered = F.flatten(
        F.transform(
            duplicates,
            lambda item: F.array(
                *(item["at"] + offset for offset in range(ngram_size))
            ),
        )
    )
    return F.when(
        F.size(words) > ngram_size, F.size(F.array_distinct(covered))
    ).otherwise(0)
