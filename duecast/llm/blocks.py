"""Multi-pass corpus processing that shuffles the texts only once.

Documents are hash-partitioned by id into blocks of several megabytes. A pass produces a few hundred
thousand small records about a block's windows. These are shuffled as *messages*: one compressed row
per receiving group instead of one row per record. A later pass cogroups each block with the messages
addressed to it, and Spark reuses the shuffle output of the texts.

A block's content and order depend only on the documents, so a task that is retried after executor
loss produces the same messages.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns
from duecast.llm.arrays import BATCH_BYTES, lengths_to_offsets, find_runs
from duecast.llm.corpus import (
    num_partitions_for,
    ship_package_to_workers,
    deduplicate_skewed_ids,
)

MESSAGE_SCHEMA = "receiver long, sender long, payload binary"

# Each block sends to about as many groups as there are blocks. Sizing blocks at this multiple of the square
# root of the corpus size keeps about 30 windows per message: 14 MB blocks at 1 TB of text, 140 MB at 100 TB.
_BLOCK_GROWTH = 14


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted and deduplicated by id, keeping each id's minimum text."""

    number: int
    doc_ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block by sorting and deduplicating a group's unordered rows."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = table["doc_id"].to_numpy()
        run_starts, _ = find_runs(doc_ids)
        return cls(
            table["block"][0].as_py(),
            doc_ids[run_starts],
            table["text"].take(run_starts).combine_chunks(),
        )


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into ``count`` blocks, with ``text_bytes`` bytes of text in total."""

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int | None = None) -> "Blocks":
        """Hash-partition documents by id, so that no source or duplicate cluster is concentrated in one block.

        Each task's Python worker needs about 30 times ``block_bytes`` of memory.
        """
        ship_package_to_workers(docs.sparkSession)
        texts, text_bytes = deduplicate_skewed_ids(docs)
        num_blocks = num_partitions_for(
            text_bytes,
            block_bytes or max(BATCH_BYTES, _BLOCK_GROWTH * math.isqrt(text_bytes)),
        )
        rows = with_columns(texts, block=f"pmod(xxhash64(doc_id), {num_blocks})")
        return cls(rows.repartition("block"), num_blocks, text_bytes)

    def visit(
        self, func: Callable[[Block], pa.Table], schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda table: func(Block.of(table)), schema
        )

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to it and apply ``func``."""
        # Re-alias the columns to disambiguate them from the same columns in the lineage of the messages.
        rows = self.rows.selectExpr(
            *(f"{name} AS {name}" for name in self.rows.columns)
        )
        cogrouped = rows.groupBy("block").cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda table, received: func(Block.of(table), received), schema
        )


def apply_by_receiver(
    messages: DataFrame, func: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each receiver's id and messages. Its output must match ``MESSAGE_SCHEMA``."""
    return messages.groupBy("receiver").applyInArrow(
        lambda key, received: func(key[0].as_py(), received), MESSAGE_SCHEMA
    )


def pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialise records into one compressed message per receiver, preserving their order.

    Numeric fields are byte-shuffled (stored by byte plane), so the high bytes of small values compress away.
    A trailing field named ``text`` stays contiguous, so the compressor can match repeated words.
    """
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int64)
    numeric_view, text_view = _byte_views(records.take(order))
    run_starts, run_lengths = find_runs(receivers)
    compress = zstandard.ZstdCompressor(level=3 if text_view.size else 1).compress
    receiver_slices = map(slice, run_starts, run_starts + run_lengths)
    payloads = [
        compress(numeric_view[rows].T.tobytes() + text_view[rows].tobytes())
        for rows in receiver_slices
    ]
    senders = np.full(len(run_starts), sender)
    return pa.table(
        {
            "receiver": receivers[run_starts],
            "sender": senders,
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise messages, returning their records sorted by sender and the sender of each record."""
    messages = messages.sort_by("sender")
    payloads = messages["payload"].to_pylist()
    counts = np.array(
        [
            zstandard.frame_content_size(payload) // dtype.itemsize
            for payload in payloads
        ],
        np.int64,
    )
    records = np.empty(counts.sum(), dtype)
    numeric_view, text_view = _byte_views(records)
    decompress = zstandard.ZstdDecompressor().decompress
    for payload, (start, end) in zip(
        payloads, pairwise(lengths_to_offsets(counts).tolist())
    ):
        content = np.frombuffer(decompress(payload), np.uint8)
        num_records = end - start
        numeric_view[start:end] = (
            content[: num_records * numeric_view.shape[1]].reshape(-1, num_records).T
        )
        text_view[start:end] = content[num_records * numeric_view.shape[1] :].reshape(
            num_records, -1
        )
    return records, np.repeat(messages["sender"].to_numpy(), counts)


def _byte_views(records: np.ndarray) -> list[np.ndarray]:
    """Return byte views of the numeric fields and the text field, each with one row per record."""
    fields = records.dtype.fields or {}
    text_offset = fields["text"][1] if "text" in fields else records.itemsize
    return np.hsplit(
        records.view(np.uint8).reshape(-1, records.itemsize), [text_offset]
    )
