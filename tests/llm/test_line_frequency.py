"""Tests for text quality metrics and per-host removal of frequent lines."""

import random

from duecast.llm.line_frequency import QualityLimits, apply_quality_rules
from duecast.llm.text_statistics import MEASURES
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    mixed_corpus,
    generate_text,
    create_documents_df,
)

LIMITS = QualityLimits(
    max_line_documents=2, max_line_share=0.0, max_removed_share=0.5, min_words=3
)


def body(seed, num_words=25):
    return generate_text(random.Random(seed), num_words, 10_000)


def test_metrics_and_base_rules_match_brute_force(spark):
    texts = mixed_corpus(seed=9) | {
        6001: "a | b\n\n\na | b\n a | b\n#*$%&<>\n \n ",
        6002: f"{body(1, 9)} {body(2, 42)} {body(1, 9)}",
        6003: f"{body(1, 9)} {body(2, 41)} {body(1, 9)}",
        6004: body(3, 19),
        6005: body(4, 20),
        6006: "z " * 9,
    }
    actual = collect_by_id(apply_quality_rules(create_documents_df(spark, texts)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert {
            name: actual[doc_id][name] for name in MEASURES
        } == brute_force.text_statistics(text)
        assert not (actual[doc_id]["kept"] and actual[doc_id]["base_failed"])
    assert [actual[doc_id]["base_failed"] for doc_id in (6002, 6003, 6004, 6005)] == [
        False,
        True,
        True,
        False,
    ]


def test_removes_lines_above_frequency_limit_per_host(spark):
    rows = [
        (1, f"Page 1 of 9 - Home\n{body(1)}\n\n2024", "a"),
        (2, f"{body(2)}\npage 2 of 9  HOME!\n2024\nTwice", "a"),
        (3, f"{body(3)}\n2024\nPage 3 of 9: home\nTwice\nTwice\nTwice", "a"),
        (4, f"Page 1 of 9 - Home\n{body(4)}", "b"),
        *((doc_id, f"{body(doc_id)}\nNo host", None) for doc_id in (5, 6, 7)),
    ]
    actual = collect_by_id(
        apply_quality_rules(create_documents_df(spark, rows), limits=LIMITS)
    )
    assert actual[1]["text"] == f"{body(1)}\n\n2024"
    assert actual[2]["text"] == f"{body(2)}\n2024\nTwice"
    assert actual[4]["text"] == rows[3][1]
    assert actual[5]["text"] == body(5)
    assert [actual[doc_id]["n_removed_lines"] for doc_id in range(1, 8)] == [
        1,
        1,
        1,
        0,
        1,
        1,
        1,
    ]
    assert all(row["kept"] for row in actual.values())


def test_frequency_limit_scales_with_host_size(spark):
    rows = [
        (
            n,
            (
                f"{body(n)}\nRare"
                if n < 5
                else f"{body(n)}\nCommon" if n < 11 else body(n)
            ),
        )
        for n in range(50)
    ]
    limits = QualityLimits(max_line_documents=2, max_line_share=0.1)
    actual = collect_by_id(
        apply_quality_rules(create_documents_df(spark, rows), limits=limits)
    )
    assert [
        doc_id for doc_id in range(50) if actual[doc_id]["n_removed_lines"]
    ] == list(range(5, 11))


def test_removes_frequent_boilerplate_from_small_and_hot_hosts(spark):
    text_expr = f"if(id < 1100, '{body(1)}', '') AS text"
    docs = spark.range(300_000).selectExpr(
        "id AS doc_id", text_expr, "if(id < 550, 'small', 'hot') AS source"
    )
    counts_df = (
        apply_quality_rules(docs)
        .filter("doc_id < 1100")
        .groupBy("source", "n_removed_lines", "kept")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("hot", 1, False, 550),
        ("small", 1, False, 550),
    ]


def test_rejects_documents_with_too_much_text_removed(spark):
    texts = {
        1: "abc def ghi",
        2: "abc def ghi\nrst uvw xy",
        3: "abc def ghi\njkl mno pqr",
    }
    rows_by_id = collect_by_id(
        apply_quality_rules(create_documents_df(spark, texts), limits=LIMITS)
    )
    columns = ("text", "removed_share", "depleted", "kept")
    actual = [tuple(rows_by_id[doc_id][name] for name in columns) for doc_id in texts]
    assert actual == [
        ("", 1.0, True, False),
        ("rst uvw xy", 9 / 17, True, False),
        ("jkl mno pqr", 0.5, False, True),
    ]


def test_optionally_keeps_first_copy_of_heavily_duplicated_text(spark):
    article = f"{body(20)}\n{body(21)}"
    rows = [
        (1, f"Menu\n{body(1)}", "a"),
        *((doc_id, f"Menu\n{article}", "a") for doc_id in (2, 2, 3, 4)),
        (5, f"{article}\n{body(5, 4)}", "a"),
        *((doc_id, article, None) for doc_id in (6, 7, 8)),
        (9, None, "a"),
    ]
    docs = create_documents_df(spark, rows)

    def collect_kept_rows(**kwargs):
        kept_df = apply_quality_rules(docs, limits=LIMITS, **kwargs).filter("kept")
        return sorted(
            map(tuple, kept_df.select("doc_id", "text", "n_removed_lines").collect())
        )

    assert collect_kept_rows() == [(1, body(1), 1)]
    assert collect_kept_rows(spare_originals=True) == [
        (1, body(1), 1),
        (2, article, 1),
        (2, article, 1),
        (6, article, 0),
    ]


def test_duplicate_rows_count_once_and_other_columns_pass_through(spark):
    duplicate = (1, f"Only here\nMenu\n{body(1)}")
    rows = [
        duplicate,
        duplicate,
        duplicate,
        (1, f"Menu\n{body(2)}"),
        (2, "Menu"),
        (3, "Menu"),
        (None, "Only here"),
        (4, None),
    ]
    docs = create_documents_df(spark, rows)
    result_df = apply_quality_rules(docs, limits=LIMITS)
    actual = sorted(
        (row["doc_id"], row["text"], row["line"], row["host"], row["kept"])
        for row in result_df.collect()
    )
    expected_kept = [
        (1, text, "own line", "own host", True)
        for text in [f"Only here\n{body(1)}"] * 3 + [body(2)]
    ]
    assert actual == sorted(expected_kept) + [
        (doc_id, "", "own line", "own host", False) for doc_id in (2, 3, 4)
    ]
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert len(set(result_df.columns)) == len(result_df.columns)


def test_handles_empty_input(spark):
    assert apply_quality_rules(create_documents_df(spark, {})).collect() == []
