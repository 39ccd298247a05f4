"""Storage for token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory with the following files. All numbers are little-endian.

``tokens-N.bin``
    Raw token ids, 16 or 32 bits each. Documents are sorted by ascending id across the shards.
``index-N.bin``
    The index partition for document ids that hash to N: an 8-byte key count, the pilots of a
    minimal perfect hash function, and one ``SLOT_DTYPE`` record per id.
``keys``
    A Parquet table of the stored document ids, since the index holds only their fingerprints.
``store.json``
    The token id dtype and the number of index partitions. Written last, as the commit marker.

Tasks read and write the binary files directly through PyArrow file systems.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import with_columns, aggregate_by
from duecast.llm.arrays import (
    BATCH_BYTES,
    binary_column,
    slice_by_size,
    lengths_to_offsets,
    find_runs,
    mix64,
    split_batches,
)
from duecast.llm.corpus import (
    DOC_ID,
    num_partitions_for,
    ship_package_to_workers,
    deduplicate_skewed_ids,
)
from duecast.llm.perfect_hash import (
    PILOT,
    bucket_indices,
    find_pilots,
    pilot_count,
    slot_indices,
)
from duecast.llm.tokens import Vocabulary
from duecast.operators.joins import join_lookup
from duecast.storage.files import Location

# ``offset`` is a document's token offset within its shard; ``start`` is its token offset within the whole store.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)

_SIZE_DTYPE = np.dtype("<i8")
_LOCATION_FIELDS = ("shard", "n_tokens", "offset", "start")
_LOCATION_SCHEMA = "doc_id long, shard long, n_tokens long, offset long, start long"
_METADATA_FILE = "store.json"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_bytes: int = 64 << 20,
    keys_per_part: int = 200_000,
) -> "TokenStore":
    """Tokenize documents, appending ``end_id`` to each, and write them to a new or empty shared directory.

    Each shard covers about ``shard_bytes`` of text, and each index partition about ``keys_per_part`` ids.
    A null or empty text is encoded as just ``end_id``. Rows with the same id are deduplicated to their
    smallest text. See the package docstring for other edge cases.
    """
    spark = docs.sparkSession
    folder = Location(spark, path)
    if folder.child_names():
        raise FileExistsError(f"{path} is not empty")
    vocabulary = Vocabulary(spark, tokenizer_path, end_id)
    uri = _qualified_uri(folder)
    texts, text_bytes = deduplicate_skewed_ids(docs)
    partitioned = texts.repartitionByRange(
        num_partitions_for(text_bytes, shard_bytes), "doc_id"
    )
    ordered = with_columns(
        partitioned.sortWithinPartitions("doc_id", "text"),
        shard="CAST(spark_partition_id() AS BIGINT)",
    )
    written = ordered.mapInArrow(
        partial(_write_shard, uri, vocabulary),
        _LOCATION_SCHEMA.removesuffix(", start long"),
    )
    written.write.parquet((folder / "keys").path)

    keys = spark.read.parquet((folder / "keys").path)
    store = TokenStore(
        path, uri, vocabulary.id_type, num_partitions_for(keys.count(), keys_per_part)
    )
    shards = aggregate_by(keys, ["shard"], tokens="sum(n_tokens)")
    shards = shards.selectExpr(
        "shard", "sum(tokens) OVER (ORDER BY shard) - tokens AS before"
    )
    locations = with_columns(
        join_lookup(keys, shards, ["shard"]), start="before + offset"
    ).drop("before")
    parts = (
        spark.range(store.parts)
        .groupBy("id")
        .cogroup(store.by_part(locations).groupBy("part"))
    )
    key_counts = parts.applyInArrow(
        lambda part, rows: _write_index(uri, part["id"][0].as_py(), rows), "keys long"
    )
    num_docs = aggregate_by(key_counts, documents="coalesce(sum(keys), 0)").first()[
        "documents"
    ]
    (folder / _METADATA_FILE).create_json(
        {"id_type": store.id_type.str, "parts": store.parts, "documents": num_docs}
    )
    return store


@dataclass(frozen=True)
class TokenStore:
    """A handle to a committed store. It holds no SparkSession, so it can be passed to tasks or a data loader."""

    path: str
    uri: str
    id_type: np.dtype
    parts: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``."""
        folder = Location(spark, path)
        metadata = (folder / _METADATA_FILE).read_json()
        return cls(
            path,
            _qualified_uri(folder),
            np.dtype(metadata["id_type"]),
            metadata["parts"],
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Uses at most four small reads and no Spark job."""
        key = np.array([doc_id], np.int64).view(np.uint64)
        with _open_file(self.uri, "index", self._parts_of(key)[0]) as index:
            size = int(_read_array(index, _SIZE_DTYPE, 0, 1)[0])
            if not size:
                return None
            pilot = _read_array(
                index,
                PILOT,
                _SIZE_DTYPE.itemsize + PILOT.itemsize * bucket_indices(key, size)[0],
                1,
            )
            slot = _read_array(
                index,
                SLOT_DTYPE,
                _slot_table_offset(size)
                + SLOT_DTYPE.itemsize * slot_indices(key, pilot, size)[0],
                1,
            )[0]
        if slot["fingerprint"] != _fingerprints(key)[0]:
            return None
        with _open_file(self.uri, "tokens", slot["shard"]) as shard:
            return _read_array(
                shard,
                self.id_type,
                int(slot["offset"]) * self.id_type.itemsize,
                slot["n_tokens"],
            )

    def read(self, spark: SparkSession, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read the token ids for each distinct ``doc_id`` in ``doc_ids``, or for all documents by default.

        Returns:
            One row per document found, with ``doc_id``, ``start``, ``n_tokens`` and its ``ids`` as
            little-endian unsigned 32-bit integers.
        """
        ship_package_to_workers(spark)
        if doc_ids is None:
            keys = spark.read.parquet(
                (Location(spark, self.path) / "keys").path
            ).select("doc_id")
        else:
            keys = doc_ids.selectExpr(f"{DOC_ID} AS doc_id").dropna().distinct()
        locations = (
            self.by_part(keys)
            .groupBy("part")
            .applyInArrow(lambda rows: self._look_up(rows), _LOCATION_SCHEMA)
        )
        # Location rows are tiny compared with the tokens they point to, so Spark must not coalesce these partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = locations.repartition(num_partitions, "shard").sortWithinPartitions(
            "start"
        )
        return ordered.mapInArrow(
            self._read_ids, "doc_id long, start long, n_tokens long, ids binary"
        )

    def by_part(self, df: DataFrame) -> DataFrame:
        """Add a ``part`` column with the index partition of each row's ``doc_id``."""

        def add_part_column(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "part", pa.array(self._parts_of(_doc_id_keys(batch)))
                )
                for batch in batches
            )

        return df.mapInArrow(
            add_part_column, ", ".join(f"{name} long" for name in [*df.columns, "part"])
        )

    def _parts_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys, 3) % np.uint64(self.parts)).view(np.int64)

    def _look_up(self, rows: pa.Table) -> pa.Table:
        with _open_file(self.uri, "index", rows["part"][0].as_py()) as index:
            size = int(_read_array(index, _SIZE_DTYPE, 0, 1)[0])
            pilots = _read_array(index, PILOT, _SIZE_DTYPE.itemsize, pilot_count(size))
            slots = _read_array(index, SLOT_DTYPE, _slot_table_offset(size), size)
        keys = _doc_id_keys(rows if size else rows[:0])
        slots = slots[slot_indices(keys, pilots[bucket_indices(keys, size)], size)]
        is_match = slots["fingerprint"] == _fingerprints(keys)
        locations = {
            name: slots[name][is_match].astype(np.int64) for name in _LOCATION_FIELDS
        }
        return pa.table({"doc_id": keys[is_match].view(np.int64), **locations})

    def _read_ids(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read token ids, using one request per run of contiguous documents."""
        for batch in batches:
            for run_start, num_docs in zip(*find_runs(batch["shard"].to_numpy())):
                locations = batch.slice(run_start, num_docs)
                with _open_file(
                    self.uri, "tokens", locations["shard"][0].as_py()
                ) as shard:
                    for chunk in slice_by_size(
                        locations["n_tokens"].to_numpy() * self.id_type.itemsize,
                        BATCH_BYTES,
                    ):
                        yield self._read_places(shard, locations[chunk])

    def _read_places(
        self, shard: pa.NativeFile, locations: pa.RecordBatch
    ) -> pa.RecordBatch:
        shard_offsets = locations["offset"].to_numpy()
        offsets = lengths_to_offsets(locations["n_tokens"].to_numpy())
        chunks = [
            _read_array(
                shard,
                self.id_type,
                shard_offsets[start] * self.id_type.itemsize,
                offsets[start + size] - offsets[start],
            )
            for start, size in zip(*find_runs(shard_offsets - offsets[:-1]))
        ]
        ids = binary_column(np.concatenate(chunks, dtype="<u4"), offsets)
        return locations.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", ids
        )


def _write_shard(
    uri: str, vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    tokens_written, last_id = 0, None
    with _create_atomically(uri, "tokens", first_batch["shard"][0].as_py()) as shard:
        for batch in chain([first_batch], batches):
            doc_ids = batch["doc_id"].to_numpy()
            run_starts, _ = find_runs(doc_ids)
            batch = batch.take(run_starts[1:] if doc_ids[0] == last_id else run_starts)
            ids, offsets = vocabulary.encode(batch["text"])
            shard.write(ids)
            columns = [
                batch["doc_id"],
                batch["shard"],
                np.diff(offsets),
                tokens_written + offsets[:-1],
            ]
            yield pa.record_batch(columns, ["doc_id", "shard", "n_tokens", "offset"])
            tokens_written, last_id = tokens_written + len(ids), doc_ids[-1]


def _write_index(uri: str, partition_id: int, locations: pa.Table) -> pa.Table:
    keys = _doc_id_keys(locations)
    pilots = find_pilots(keys)
    slot_ids = slot_indices(keys, pilots[bucket_indices(keys, len(keys))], len(keys))
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_ids] = _fingerprints(keys)
    for name in _LOCATION_FIELDS:
        slots[name][slot_ids] = locations[name].to_numpy()
    with _create_atomically(uri, "index", partition_id) as index:
        index.write(
            b"".join(
                section.tobytes()
                for section in (np.array([len(keys)], _SIZE_DTYPE), pilots, slots)
            )
        )
    return pa.table({"keys": [len(keys)]})


def _doc_id_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["doc_id"].to_numpy().view(np.uint64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return collision-free fingerprints, so looking up a missing id never gives a false positive."""
    return mix64(keys, 4)


def _slot_table_offset(size: int) -> int:
    return _SIZE_DTYPE.itemsize + PILOT.itemsize * pilot_count(size)


def _qualified_uri(folder: Location) -> str:
    file_system, path = folder.resolve()
    return file_system.makeQualified(path).toUri().toASCIIString()


def _resolve_file(uri: str, kind: str, number: int) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{uri}/{kind}-{number:07d}.bin")


def _open_file(uri: str, kind: str, number: int) -> pa.NativeFile:
    file_system, path = _resolve_file(uri, kind, number)
    return file_system.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, int(count)
    )


@contextmanager
def _create_atomically(uri: str, kind: str, number: int) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this task attempt, then rename it once it is complete.

    All attempts of a task write identical bytes, so it doesn't matter which one commits first.
    """
    file_system, path = _resolve_file(uri, kind, number)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    if file_system.get_file_info(path).type == FileType.NotFound:
        file_system.move(temp_path, path)
    else:
        file_system.delete_file(temp_path)
