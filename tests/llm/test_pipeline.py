"""Tests for the pipeline, using a synthetic corpus in which every stage has something to remove."""

import random

import pytest

import corpus_pipeline
from duecast.llm.tokens import tokenizer_file
from duecast.sources.literals import create_small_df
from duecast.storage.scratch import materialize
from tests.llm.corpora import generate_text, create_documents_df
from tests.llm.test_tokens import reference_token_ids

BODY = [generate_text(random.Random(seed), 120, 10_000) for seed in range(40)]
QUESTION = generate_text(random.Random(99), 30, 10_000)
LONG_TEXT = generate_text(random.Random(98), 30_000, 10_000)

ROWS = [
    *((doc_id, f"Accept all cookies\n{BODY[doc_id]}", "shop") for doc_id in range(12)),
    *(
        (doc_id, f"{BODY[doc_id]}\nViewed {doc_id} times today", f"blog {doc_id}")
        for doc_id in range(12, 24)
    ),
    (
        24,
        "Viewed 3 times today\n"
        + "".join(f"Viewed {n} times today\n" for n in range(9)),
        "counter",
    ),
    (25, "far too short", "shop"),
    (26, "buy now " * 50, "shop"),
    (27, None, None),
    (28, BODY[28], None),
    (28, BODY[28], None),
    (29, BODY[28].upper(), "mirror"),
    (30, f"{BODY[28]} and more", "mirror"),
    (31, f"{BODY[31]} {QUESTION}", "forum"),
    (32, LONG_TEXT, "library"),
    (None, BODY[33], "forum"),
]


def write_data_folder(spark, data_dir, rows):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "1 AS others", "2 AS turn"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [{"item_id": 0, "text": QUESTION}], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, ROWS)
    raw_docs = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    ids_per_stage = []
    for _, stage in filters:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == raw_docs.dtypes
        ids_per_stage.append(
            sorted(row["doc_id"] for row in docs.filter("doc_id >= 24").collect())
        )
    assert ids_per_stage == [
        [24, 28, 28, 29, 30, 31, 32],
        [28, 28, 29, 30, 31, 32],
        [28, 31, 32],
        [28, 32],
    ]

    rows = docs.collect()
    texts = {doc_id: BODY[doc_id] for doc_id in [*range(24), 28]} | {
        12: ROWS[12][1],
        32: LONG_TEXT,
    }
    assert {row["doc_id"]: row["text"] for row in rows} == texts
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert {
        (row["kept"], row["templates"], row["others"], row["turn"]) for row in rows
    } == {("own kept", "own templates", 1, 2)}
    token_counts = dict(
        pack(spark, docs, data_dir).groupBy("doc_id").sum("length").collect()
    )
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    assert token_counts == {
        doc_id: len(reference_token_ids(tokenizer_path, text, 1))
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("rows", "packed"), [([], set()), (ROWS[25:], {28, 32})], ids=["empty", "odd rows"]
)
def test_runs_end_to_end(spark, tmp_path, rows, packed):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert {row["doc_id"] for row in result_df.collect()} == packed


def test_keeps_one_copy_when_duplicates_dominate_a_source(spark):
    article = "\n".join(BODY[:3])
    docs = create_documents_df(
        spark,
        [
            (0, BODY[5], "mirror"),
            *((doc_id, article, "mirror") for doc_id in range(1, 30)),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, ""))
    assert sorted(map(tuple, docs.select("doc_id", "text").collect())) == [
        (0, BODY[5]),
        (1, article),
    ]
