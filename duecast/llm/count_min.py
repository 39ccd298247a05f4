"""A distributed count-min sketch that scales with the corpus, because no single machine holds all of it.

Each row of counters is partitioned into as many slices as there are blocks. A block's local sketch is
sparse: it holds only the counters that it updates and their increments. One task per slice merges the
local sketches and sends each block the merged values of its counters. The block then takes the minimum
across rows, which never underestimates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.llm.arrays import find_runs, mix64
from duecast.llm.blocks import (
    Block,
    Blocks,
    pack_messages,
    apply_by_receiver,
    unpack_messages,
)
from duecast.llm.corpus import num_partitions_for

# Counter positions are delta-encoded within each message.
_INCREMENT = np.dtype([("gap", "<u4"), ("count", "<u4")])
_MAGNITUDE = np.dtype("u1")


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``depth`` rows of ``slices`` slices with ``width`` counters each.

    Counts are reported as magnitudes (bit lengths): 1 for a key that occurs once,
    2 for a key that occurs two or three times, and so on.
    """

    depth: int
    slices: int
    width: int

    @classmethod
    def sized_for(
        cls,
        blocks: Blocks,
        bytes_per_key: float,
        depth: int = 2,
        counters_per_key: float = 8,
    ) -> "CountMin":
        """Size a sketch to detect repeated keys with a false positive rate of about ``counters_per_key ** -depth``."""
        num_counters = blocks.text_bytes / bytes_per_key * counters_per_key
        return cls(depth, blocks.count, num_partitions_for(num_counters, blocks.count))

    def count(
        self, blocks: Blocks, extract_keys: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        """Sketch the 64-bit keys of all blocks and return the messages that :meth:`magnitudes` reads."""
        return apply_by_receiver(
            blocks.visit(lambda block: self.sketch(block.number, extract_keys(block))),
            self.merge,
        )

    def sketch(self, block_number: int, keys: np.ndarray) -> pa.Table:
        """Build a block's local sketch as one message per slice."""
        messages = []
        for row in range(self.depth):
            counters = np.sort(self._counters(keys, row))
            run_starts, counts = find_runs(counters)
            slices, positions = np.divmod(counters[run_starts], self.width)
            increments = np.empty(len(run_starts), _INCREMENT)
            increments["gap"], increments["count"] = (
                np.diff(positions, prepend=0),
                counts,
            )
            slice_starts, _ = find_runs(slices)
            increments["gap"][slice_starts] = positions[slice_starts]
            messages.append(
                pack_messages(block_number, row * self.slices + slices, increments)
            )
        return pa.concat_tables(messages)

    def merge(self, slice_number: int, messages: pa.Table) -> pa.Table:
        """Sum one slice across all local sketches and send each block its magnitudes in counter order."""
        increments, senders = unpack_messages(messages, _INCREMENT)
        positions = np.cumsum(increments["gap"], dtype=np.int64)
        run_starts, run_lengths = find_runs(senders)
        positions -= np.repeat(
            positions[run_starts] - increments["gap"][run_starts], run_lengths
        )
        _, magnitudes = np.frexp(np.bincount(positions, increments["count"])[positions])
        return pack_messages(slice_number, senders, magnitudes.astype(_MAGNITUDE))

    def magnitudes(self, keys: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Return an upper bound on each key's magnitude. ``keys`` must be exactly the keys the block sketched."""
        merged, _ = unpack_messages(messages, _MAGNITUDE)
        estimates = []
        for row in range(self.depth):
            unique_counters, inverse_indices = np.unique(
                self._counters(keys, row), return_inverse=True
            )
            estimates.append(merged[inverse_indices])
            merged = merged[len(unique_counters) :]
        return np.minimum.reduce(estimates)

    def _counters(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix64(keys, row) % np.uint64(self.slices * self.width)).view(np.int64)
