"""Tests for template-based detection of benchmark contamination. All questions are synthetic."""

import random

import pytest

from duecast.llm.decontamination import find_benchmark_leaks
from duecast.sources.literals import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    create_documents_df,
)

TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the river. "
    "How much farther does {0} walk than {1} before they both turn back?"
)
ITEM = TEMPLATE.format("Alice", "Omar", 12, 7, "miles")
ARITHMETIC_ITEM = "What is 12 + 15 * 3 - 7 / 2 + 81 - 44 * 6 + 19 - 23 + 5 * 8?"
SHORT_ITEM = "Name the longest river that flows through both deserts."
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, ARITHMETIC_ITEM),
    (3, SHORT_ITEM),
    (4, "Too short to tell"),
    (5, None),
    (6, ""),
    (None, "la " * 40),
]

CASES = {
    "verbatim": (f"Homework:\n{ITEM}\nAnswer below.", [1], False),
    "other spacing and punctuation": (
        ITEM.replace(" ", " | ").replace("?", "!!"),
        [1],
        False,
    ),
    "in lower case": (ITEM.lower(), [1], False),
    "in upper case": (ITEM.upper(), [1], False),
    "other names, numbers and units": (
        TEMPLATE.format("Zoë", "Kim", "3.5", "two", "km"),
        [1],
        True,
    ),
    "a long enough part": (" ".join(ITEM.split()[4:18]), [1], False),
    "too short a part": (" ".join(ITEM.split()[4:16]), [], False),
    "the same short part twice": (" ".join(ITEM.split()[4:14] * 2), [], False),
    "names that change midway": (
        ITEM.replace("does Alice walk than Omar", "does Peter walk than Maria"),
        [1],
        False,
    ),
    "other names that change midway": (
        TEMPLATE.format("Zoë", "Kim", 3, 4, "km").replace(
            "does Zoë walk than Kim", "does Peter walk than Maria"
        ),
        [],
        False,
    ),
    "two people made one": (TEMPLATE.format("Kim", "Kim", 3, 4, "km"), [], False),
    "a number in the place of a name": (
        TEMPLATE.format(40, 50, 12, 7, "miles"),
        [],
        False,
    ),
    "the same sum": (ARITHMETIC_ITEM, [2], False),
    "any other numbers": (
        "What is " + " + ".join(map(str, range(100, 140))),
        [],
        False,
    ),
    "a whole short item and another": (
        f"{SHORT_ITEM} {ITEM} Too short to tell",
        [1, 3, 4],
        False,
    ),
    "an item shorter than a window": (
        "It was too SHORT to tell, they said.",
        [4],
        False,
    ),
    "nothing but such an item": ("Too short to tell", [4], False),
    "a part of such an item": ("Rather short to tell", [], False),
    "at the end of a long text": (
        f"{generate_text(random.Random(1), 50_000)} {ITEM}",
        [1],
        False,
    ),
    **{
        f"odd text {index}": (text, [], False)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    },
}


def create_benchmark_df(spark, items):
    records = (
        {"item_id": item_id, "text": text, "doc_id": "own", "key": "own"}
        for item_id, text in items
    )
    return create_small_df(
        spark, records, "item_id long, text string, doc_id string, key string"
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    docs = create_documents_df(
        spark, {doc_id: text for doc_id, (text, _, _) in enumerate(CASES.values())}
    )
    rows_by_id = collect_by_id(
        find_benchmark_leaks(docs, create_benchmark_df(spark, ITEMS))
    )
    return {case: rows_by_id[doc_id] for doc_id, case in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_contamination_result_matches_expected(verdicts, case):
    _, item_ids, reparameterised = CASES[case]
    row = verdicts[case]
    assert (row["contaminated"], row["item_ids"], row["reparameterised"]) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_matched_tokens_count_each_item_word_once(verdicts):
    assert verdicts["verbatim"]["matched_tokens"] == len(ITEM.split())
    assert verdicts["a long enough part"]["matched_tokens"] == 14
    assert verdicts["names that change midway"]["matched_tokens"] == 19
    assert verdicts["an item shorter than a window"]["matched_tokens"] == 4


def test_returns_one_result_per_id_and_never_matches_across_rows(spark):
    words = SHORT_ITEM.split()
    rows = [
        (1, ITEM),
        (1, ITEM),
        (1, "clean"),
        (None, ITEM),
        (2, " ".join(words[:4])),
        (3, " ".join(words[4:])),
    ]
    actual = collect_by_id(
        find_benchmark_leaks(
            create_documents_df(spark, rows, 1).orderBy("doc_id"),
            create_benchmark_df(spark, ITEMS),
        )
    )
    assert {doc_id: row["item_ids"] for doc_id, row in actual.items()} == {
        1: [1],
        2: [],
        3: [],
    }


def test_handles_empty_inputs(spark):
    assert (
        find_benchmark_leaks(
            create_documents_df(spark, {}), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    result_df = find_benchmark_leaks(
        create_documents_df(spark, {1: ITEM}), create_benchmark_df(spark, [])
    )
    assert [tuple(row) for row in result_df.collect()] == [(1, False, [], 0, False)]
