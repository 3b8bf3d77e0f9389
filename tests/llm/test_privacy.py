"""Test PII detection against reference regexes, and quasi-identifier redaction against hand-computed disclosure ratios.

All names, addresses and numbers here are synthetic.
"""

import random
import re
from collections import Counter

import pytest

from clickloom.llm import privacy
from tests.llm.corpus import EDGE_CASE_ROWS, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def entities(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            if {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                yield kind, *match.span()


def random_pii_text(seed):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) 010-",
        "25",
        "6",
        "0",
        "10.0.0.",
        "é\U0001f600",
    ]
    return "".join(
        random.Random(seed).choices(
            [*fragments, "4111 1111-1111 1111", "\n", "9" * 25], k=14
        )
    )


ROWS = [(i, random_pii_text(i)) for i in range(400)]
ROWS += [
    *(
        (500 + i, f"the Quillon of Zembla wrote note{suffix} from q@example.org")
        for i, suffix in enumerate("dsry")
    ),
    (504, "the map shows zembla"),
    *((510 + i, f"the rest of it came from number{i} who wrote") for i in range(30)),
    *((550 + i, "copied Xanadu at 77b x@example.org") for i in range(5)),
    (560, "﻿a \U0001f600 10.0.0.1﻿+1 555 010 0000x@example.org 4111111111111111"),
    *EDGE_CASE_ROWS,
]
LONG_ROWS = [
    (600, "1" * 100_000 + " " + "a" * 100_000 + " @ " + "1 " * 50_000),
    (601, "a@b" + ".c" * 50_000),
]
LONG_ROWS += [
    (
        602 + variant,
        "the " * variant + " ".join(f"é{i} u{i}@example.org" for i in range(2000)),
    )
    for variant in range(3)
]


@pytest.fixture(scope="module")
def sanitised(spark):
    return privacy.sanitise(table(spark, ROWS + LONG_ROWS)).collect()


@pytest.fixture(scope="module")
def by_id(sanitised):
    return {row.doc_id: row for row in sanitised}


def test_entities_match_reference_patterns(sanitised):
    short_rows = [row for row in sanitised if row.doc_id not in dict(LONG_ROWS)]
    actual = Counter(
        (
            row.doc_id,
            *(tuple(span) for span in row.spans if span.kind in REFERENCE_PATTERNS),
        )
        for row in short_rows
    )
    assert actual == Counter((doc_id, *entities(text)) for doc_id, text in ROWS)
    assert {
        span.kind for row in short_rows for span in row.spans
    } >= REFERENCE_PATTERNS.keys()


def test_quasi_identifiers_are_removed_or_generalised(by_id):
    # Quillon always co-occurs with the email. Zembla does in 4 of 5 documents: 1 - ln(5/4) / ln(455/4) = 0.95.
    assert by_id[501].text == "the  of [NAME] wrote notes from [EMAIL]"
    assert by_id[501].spans == [
        ("email", 39, 52),
        ("generalised", 15, 21),
        ("removed", 4, 11),
    ]


def test_duplicates_of_single_text_generalise_only_names_and_numbers(by_id):
    assert by_id[550].text == "copied [NAME] at [NUMBER] [EMAIL]"


def test_single_text_suffices_to_redact_entity_substrings_and_caseless_names(spark):
    # The names and addresses are synthetic.
    expected = {
        "ask jdoe or doe kindly at JDoe@example.org": "ask [WORD] or [WORD] kindly at [EMAIL]",
        "ask 山田 or ليلى or ნინო at +1 555 010 0000": "ask [WORD] or [WORD] or [WORD] at [PHONE]",
        "ask 请 for example at z@example.org": "ask 请 for example at [EMAIL]",
    }
    expected |= {
        text: text for text in (f"ask 请 for example or at {i}" for i in range(20))
    }
    rows = privacy.sanitise(table(spark, list(enumerate(expected)) * 2)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        list(enumerate(expected.values())) * 2
    )


def test_overlapping_entities_are_replaced_once(by_id):
    assert by_id[560].text == "﻿a \U0001f600 [IP]﻿[PHONE] [CARD]"


def test_rows_without_entities_are_unchanged(sanitised):
    unchanged = Counter(
        (row.doc_id, row.text)
        for row in sanitised
        if not row.spans and row.digest == "other"
    )
    assert unchanged == Counter(
        [*(row for row in ROWS if not any(entities(row[1]))), LONG_ROWS[0]]
    )


def test_long_entities_and_entity_lists_are_fully_scanned(by_id):
    assert by_id[601].text == "[EMAIL]"
    assert Counter(span.kind for span in by_id[604].spans) == {
        "email": 2000,
        "removed": 2000,
    }


def test_handles_empty_input_and_entity_present_in_every_row(spark):
    assert privacy.sanitise(table(spark, [])).isEmpty()
    rows = privacy.sanitise(
        table(spark, [(i, f"ask {i} at a@example.org") for i in range(3)])
    ).collect()
    assert sorted(row.text for row in rows) == [f"ask {i} at [EMAIL]" for i in range(3)]
