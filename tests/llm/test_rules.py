"""Test quality metrics against a pure-Python reference, and the rule cascade's ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from clickloom.llm import rules
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_WORDS = random_text(1, 200, prefix="wo").split()


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_random_long_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é\U0001f600", "#|", " ", " ", " ", "\n", "\r\n", " "]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(150)]
    rows += [
        (200, random_text(0, 60_000)),
        (201, "same " * 60_000),
        (202, "a a a a"),
        (203, "a a a"),
        *EDGE_CASE_ROWS,
    ]
    result = rules.apply_rules(table(spark, rows), report=MEASURES).select(
        "doc_id", *MEASURES
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (doc_id, *reference_measures(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_only_its_target_text(spark):
    texts = {
        None: " ".join(CLEAN_WORDS[:50]),
        "too_short": " ".join(CLEAN_WORDS[:49]),
        "repeated_phrases": " ".join(CLEAN_WORDS * 2),
        "repeated_lines": " ".join(CLEAN_WORDS) + "\nmenu" * 4,
        "symbols": "## ".join(CLEAN_WORDS),
        "word_length": "-and-longer ".join(CLEAN_WORDS),
        "shouting": " ".join(CLEAN_WORDS).upper(),
        "few_letters": " ".join(CLEAN_WORDS).replace("wo", "100"),
        "bullet_lines": "".join(
            f"- {' '.join(CLEAN_WORDS[i : i + 10])}\n" for i in range(0, 200, 10)
        ),
        "cut_off_lines": "...\n".join(CLEAN_WORDS),
    }
    result = (
        rules.apply_rules(table(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in result] == [
        (name, name is None) for name in texts
    ]


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    def make_slow_rule(predicate):
        return lambda m: F.sha2(F.repeat(m["text"], 20_000), 256).contains(
            "no such digit"
        ) | predicate(m)

    cascade = {
        "never": lambda m: m["n_words"] < 0,
        "slow": make_slow_rule(lambda m: m["n_words"] > 20),
        "cheap": lambda m: m["n_words"] > 50,
    }
    steps = rules.plan_cascade(
        table(spark, [(i, "a " * i) for i in range(1, 101)]), cascade
    )
    assert [(step.name, step.reached, step.rejected) for step in steps] == [
        ("cheap", 100, 50),
        ("slow", 50, 30),
        ("never", 20, 0),
    ]


def test_rejection_short_circuits_later_rules(spark):
    cascade = {
        "empty": lambda m: m["n_words"] == 0,
        "needs_words": lambda m: F.assert_true(m["n_words"] > 0).isNotNull(),
    }
    result = rules.apply_rules(
        table(spark, [(1, ""), (2, "word")]), cascade, sample_rows=0
    )
    assert dict(result.select("doc_id", "kept").collect()) == {1: False, 2: True}


def test_handles_empty_input_and_plan_has_no_python_udfs_or_shuffles(spark):
    assert rules.apply_rules(table(spark, [])).isEmpty()
    plan = rules.apply_rules(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )._jdf.queryExecution()
    assert not re.search("Python|Arrow|Exchange", plan.executedPlan().toString())
