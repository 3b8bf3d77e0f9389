"""Test substring deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter

import pytest

from clickloom.llm import repeats
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table, split_words


def brute_force_repeats(rows, ngram_size):
    def get_ngrams(words):
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, min_words, anchor_words):
    result = repeats.remove_duplicate_spans(
        table(spark, rows), min_words, anchor_words
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )
    assert actual == Counter(brute_force_repeats(rows, min_words))
    return {row.doc_id: row for row in result}


def test_handles_shared_passages_duplicates_and_edge_cases(spark):
    passage = random_text(1, 120).split()
    long_passage = random_text(2, 30_000).split()
    rows = [
        # The first document containing the passage's anchors has no matching span that reaches min_words.
        (1, " ".join([*passage[:49], "x", *passage[40:89], "y", *passage[75:]])),
        (2, f"{random_text(3, 30)} {' '.join(passage)}"),
        (3, f"kept\n\nlines\t{'  '.join(passage[10:60])}\nand tail"),
        (4, " ".join(["z", *passage[10:59], "z"])),
        (5, " ".join(long_passage)),
        (
            6,
            " ".join(
                "edit" if i % 700 == 0 else word
                for i, word in enumerate(long_passage[5:])
            ),
        ),
        (7, f"{random_text(4, 60)} {random_text(4, 60)}"),
        (8, "again " * 300),
        (9, "again " * 50),
        *[(10, random_text(5, 70))] * 2,
        (10, random_text(5, 71)),
        *[(11, random_text(5, 70))] * 2,
        (None, random_text(6, 70)),
        (12, random_text(6, 70)),
        *((100 + i, random_text(7, 90)) for i in range(40)),
        *EDGE_CASE_ROWS,
    ]
    result = assert_matches_brute_force(spark, rows, 50, 24)
    assert [result[doc_id].n_removed for doc_id in (2, 3, 4, 7, 9, 12)] == [
        0,
        50,
        0,
        0,
        50,
        0,
    ]
    assert (result[3].text, result[3].removed) == ("kept\n\nlines\tand tail", [(2, 52)])
    assert result[9003].text == " \t\n\x0b\x0c\r "


@pytest.mark.parametrize(("min_words", "anchor_words"), [(9, 3), (8, 8)])
def test_handles_frequent_coincidental_anchor_matches(spark, min_words, anchor_words):
    rng = random.Random(min_words)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, min_words, anchor_words)


def test_handles_empty_input(spark):
    assert repeats.remove_duplicate_spans(table(spark, [])).isEmpty()
