"""Small synthetic corpora with the duplicates, shared passages and edge cases found in real data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that operators use internally. Every test table includes them to catch name collisions.
CONFLICTING_COLUMNS = "block start line line_no host removed share key kept n_words component_id score templates".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n \r\x0b\x0c",
    "one",
    "One",
    "two words",
    "two  words\n",
    "\n\nthree short words\n\n",
    "a b c d　 e\u0085f \x1c g\x00h",
    "ÉCOLE école ΟΔΟΣ οδος 日本語のテキスト 🙂🙂 é İi",
    "it's <|endoftext|> they'll  <|startoftext|>x don't. 1,234.50$ (a);b",
    "x" * 700,
    "x" * 650 + "y",
    "é" * 90,
    "la " * 300,
    "la " * 299 + "di",
    "tick tock " * 120,
]


def generate_text(rng, num_words, vocab_size=400):
    """Generate text from synthetic words with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    hex_to_letters = str.maketrans("0123456789abcdef", "aeioubdklmnprsta")
    return " ".join(
        f"{n * 7919:x}".translate(hex_to_letters)[: 2 + n % 6] for n in word_ids
    )


def apply_random_edits(rng, text, num_edits):
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def mixed_corpus(seed=1, size=120):
    """Return texts by id: unique texts, exact and near duplicates, quotations, a very long text and ``EDGE_CASE_TEXTS``."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, 80)]
    while len(texts) < size:
        source, draw = rng.choice(texts), rng.random()
        if draw < 0.15:
            texts.append(source)
        elif draw < 0.45:
            texts.append(apply_random_edits(rng, source, rng.randrange(1, 4)))
        elif draw < 0.65:
            texts.append(
                f"{generate_text(rng, 25)}\n{passage[rng.randrange(40) :]}\n{generate_text(rng, 10)}"
            )
        else:
            texts.append(generate_text(rng, rng.randrange(3, 150)))
    texts += [
        f"{generate_text(rng, 30_000)} {passage}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 5000), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from a dict of texts by id, or from (id, text[, source]) tuples."""
    rows = [
        (*row, "host")[:3] for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(
            [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
        )
    }
    extra_columns = {
        name: pa.array([f"own {name}"] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def with_edge_case_rows(texts):
    """Return the rows of ``texts`` plus a row with a null id and duplicate ids with identical or longer text."""
    samples = [(doc_id, text) for doc_id, text in texts.items() if text][:3]
    return [
        *texts.items(),
        (None, samples[0][1]),
        samples[1],
        samples[1],
        (samples[2][0], samples[2][1] + " and more"),
    ]


def read_document_texts(data_dir):
    """Read the documents in a data directory and return their texts by id."""
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
