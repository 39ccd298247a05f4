"""Tests for line template mining and removal of templated lines."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

from duecast.llm.line_templates import WILDCARD, TemplateTreeConfig, drop_template_lines
from duecast.operators.joins import ROWS_PER_TASK
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    collect_by_id,
    mixed_corpus,
    generate_text,
    create_documents_df,
)
from tests.test_query_plans import count_operator_output_rows, count_shuffled_rows

TREE = TemplateTreeConfig(min_documents=3)
NAMES = ["ann", "bo", "cy", "di", "ed", "flo"]


def run_template_cleaning(spark, rows, config=TREE, **kwargs):
    return collect_by_id(
        drop_template_lines(create_documents_df(spark, rows), config, **kwargs)
    )


def reference_template_cleaning(texts, config):
    """Return cleaned texts by id, using a reference parser that holds the whole template tree in memory."""

    def mask_variables(line):
        markers = [*"0123456789@", "://"]
        return tuple(
            WILDCARD if any(marker in token for marker in markers) else token
            for token in split_words(line)
        )

    def get_fields(pattern):
        return [
            (len(pattern), pattern[: config.leading_tokens], position, token)
            for position, token in enumerate(pattern)
        ]

    ids_by_pattern = defaultdict(set)
    support = Counter()
    templates = {}
    ids_by_template = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            ids_by_pattern[mask_variables(line)].add(doc_id)
    for pattern, doc_ids in ids_by_pattern.items():
        support.update(
            {
                field: len(doc_ids)
                for field in get_fields(pattern)
                if field[-1] != WILDCARD
            }
        )
    for pattern, doc_ids in ids_by_pattern.items():
        min_matches = max(
            1,
            ceil(
                Fraction(str(config.min_similarity))
                * sum(token != WILDCARD for token in pattern)
            ),
        )
        for min_support in (config.min_documents, 2):
            supports = [
                support[field] * (support[field] >= min_support)
                for field in get_fields(pattern)
            ]
            if pattern and (support_level := sorted(supports)[-min_matches]):
                templates[pattern] = tuple(
                    token if 2 * n > support_level else WILDCARD
                    for token, n in zip(pattern, supports)
                )
                ids_by_template[templates[pattern]] |= doc_ids
                break

    def should_keep_line(doc_id, line):
        template = templates.get(mask_variables(line), ())
        is_long = sum(token != WILDCARD for token in template) >= config.long_tokens
        return len(ids_by_template[template]) < config.min_documents and not (
            is_long and doc_id > min(ids_by_template[template])
        )

    lines_by_id = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    return {
        doc_id: "\n".join(line for line in lines if should_keep_line(doc_id, line))
        for doc_id, lines in lines_by_id.items()
    }


def test_matches_reference_parser(spark):
    rng = random.Random(10)
    repetitive_texts = {
        7000 + n: "\n".join(generate_text(rng, rng.randrange(7), 6) for _ in range(12))
        for n in range(60)
    }
    texts = mixed_corpus(seed=10) | repetitive_texts
    actual = run_template_cleaning(spark, texts)
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == reference_template_cleaning(texts, TREE)
    assert (
        sum(
            WILDCARD in template
            for row in actual.values()
            for template in row["templates"]
        )
        > 20
    )


def test_matches_reference_parser_on_mixed_whitespace_and_special_characters(spark):
    # The garbled lines are synthetic test data.
    rng = random.Random(13)
    tokens = [
        "a",
        "é",
        "😀",
        "😀7",
        "x😀y@z",
        "a:b",
        "a:/b",
        "a:b://c",
        "://",
        "\u00a0",
        "\x00",
        "\x1f",
        "٣",
        "<*>",
    ]
    separators = [" ", " ", " ", "  ", "\t", "\x0b", "\x0c", "\r", " \t "]
    lines = [rng.choices(tokens, k=rng.randrange(7)) for _ in range(150)]

    def join_with_random_whitespace(line):
        return "".join(rng.choice(separators) + token for token in line)[
            rng.randrange(2) :
        ] + rng.choice(["", "", *separators])

    texts = {
        doc_id: "\n".join(map(join_with_random_whitespace, rng.sample(lines, 8)))
        for doc_id in range(50)
    }
    actual = {
        doc_id: row["text"]
        for doc_id, row in run_template_cleaning(spark, texts).items()
    }
    assert actual == reference_template_cleaning(texts, TREE) != texts


def test_variable_fields_become_wildcards(spark):
    bodies = [generate_text(random.Random(n), 20, 10_000) for n in range(6)]
    texts = {
        n: f"Posted by {name} at {n}:30 in topic-{name}\n{bodies[n]}\n\n{n} {n}\n{n}.5 seconds  elapsed"
        for n, name in enumerate(NAMES)
    }
    texts[6] = (
        "Posted by nobody that we would know\nPosted by ann at 9:30 in topic-ann today"
    )
    actual = run_template_cleaning(spark, texts)
    for n in range(6):
        assert actual[n]["text"] == f"{bodies[n]}\n\n{n} {n}"
        assert actual[n]["templates"] == [
            "<*> seconds elapsed",
            "Posted by <*> at <*> in <*>",
        ]
    assert (
        actual[6]["text"],
        actual[6]["n_removed_lines"],
        actual[6]["templates"],
    ) == (texts[6], 0, [])


def test_low_cardinality_field_becomes_wildcard(spark):
    actual = run_template_cleaning(
        spark, {n: f"Signed in as {NAMES[n % 3]} today" for n in range(12)}
    )
    assert {tuple(row["templates"]) for row in actual.values()} == {
        ("Signed in as <*> today",)
    }


def test_keep_first_preserves_lines_in_first_document(spark):
    texts = {
        n: f"Share this with {name}\nOwn {name}" for n, name in enumerate(NAMES, 5)
    }
    actual = run_template_cleaning(spark, texts, keep_first=True)
    assert [actual[n]["text"] for n in (5, 6, 7)] == [
        "Share this with ann\nOwn ann",
        "Own bo",
        "Own cy",
    ]


def test_only_long_templates_are_deduplicated_below_min_documents(spark):
    passage = generate_text(random.Random(11), 60, 10_000)
    credit = "This story was first told by {} and is used with leave"
    texts = {
        1: f"{passage}\nWe like apples\nThank you",
        2: f"We like pears\n{passage}\nThank you",
        **{n: f"{credit.format(NAMES[n])}\n{NAMES[n]}" for n in (3, 4, 5)},
    }
    actual = {
        doc_id: row["text"]
        for doc_id, row in run_template_cleaning(
            spark, texts, TemplateTreeConfig()
        ).items()
    }
    assert actual == texts | {2: "We like pears\nThank you", 4: NAMES[4], 5: NAMES[5]}


def test_duplicates_within_an_id_count_once_and_other_columns_pass_through(spark):
    duplicate = (1, "Skip to content\n" + "all mine here\n" * 5)
    rows = [
        duplicate,
        duplicate,
        duplicate,
        (1, "x\nSkip to content"),
        (2, "Skip to content"),
        (3, "Skip to content"),
        (4, None),
    ]
    actual = drop_template_lines(
        create_documents_df(
            spark, [*rows, (None, "all mine here"), (5, "all mine here")]
        ),
        TREE,
    ).collect()
    expected = [(1, "all mine here\n" * 5)] * 3 + [
        (1, "x"),
        (2, ""),
        (3, ""),
        (4, ""),
        (5, "all mine here"),
    ]
    assert sorted((row["doc_id"], row["text"]) for row in actual) == expected
    assert {(row["line"], row["removed"], row["source"]) for row in actual} == {
        ("own line", "own removed", "host")
    }


def test_handles_empty_input(spark):
    assert run_template_cleaning(spark, {}) == {}


def test_long_lines_are_not_shuffled_token_by_token(spark):
    passages = [generate_text(random.Random(n), 500 + n, 10_000) for n in range(20)]
    texts, actual = dict(enumerate(passages * 2)), {}
    assert (
        count_shuffled_rows(
            spark, lambda: actual.update(run_template_cleaning(spark, texts))
        )
        < 1000
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == dict(
        enumerate(passages + [""] * 20)
    )


def test_leaf_sizes_are_computed_without_exploding_tokens(spark):
    passages = [generate_text(random.Random(n), 500 + n, 10_000) for n in range(20)]
    num_tokens = sum(len(split_words(passage)) for passage in passages)
    assert (
        num_tokens
        <= count_operator_output_rows(
            spark,
            lambda: run_template_cleaning(spark, dict(enumerate(passages * 2))),
            "Generate",
        )
        < 1.1 * num_tokens
    )


def test_matches_reference_parser_when_leaf_is_too_large_for_one_task(spark):
    rng = random.Random(12)
    prefix = generate_text(rng, 80, 10_000)
    skewed_texts = {
        7000 + n: f"{prefix} {generate_text(rng, 20, 10_000)}"
        for n in range(ROWS_PER_TASK // 80)
    }
    texts = mixed_corpus(seed=12) | skewed_texts
    actual = {
        doc_id: row["text"]
        for doc_id, row in run_template_cleaning(spark, texts).items()
    }
    assert actual == reference_template_cleaning(texts, TREE)
    assert not any(actual[doc_id] for doc_id in skewed_texts)
