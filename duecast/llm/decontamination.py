"""Benchmark contamination detection, including copies with different numbers, names and units.

Documents and benchmark items are normalised to templates, in which those words become typed
placeholders, or *slots*. Sliding windows (n-grams) of the templates are joined by hash. Windows that
match at the same offset between document and item form an alignment, which is accepted if its slot
values map consistently: if Alice in the item is Bob in the document, she is Bob throughout, and no
other name maps to Bob. Verbatim windows, whose slot values are unchanged, count in any alignment.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal, aggregate_by
from duecast.llm.arrays import lengths_to_offsets, mix64, split_batches, window_hashes
from duecast.llm.corpus import stage, ship_package_to_workers, select_texts
from duecast.llm.words import Words
from duecast.operators.joins import join_lookup

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
    half twice
""".split()

# Units of length, mass, volume, time, currency and a few others. Each also matches with a trailing "s".
UNITS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft yard
    mile mg kg milligram gram kilogram ton tonne ounce oz pound lb ml milliliter millilitre liter litre gallon pint cup
    second sec minute min hour hr day week month year dollar euro cent penny pence yen rupee peso usd eur gbp
    percent degree celsius fahrenheit mph km/h m/s watt kw volt joule calorie acre hectare byte kb mb gb
""".split()

# Words that are capitalised at the start of a sentence but are not names.
COMMON_WORDS = """
    about after all an and any are as at be because before both but by calculate can compute consider did do does each
    every explain find first for from given had has have he her his how if in is it its last let next no not now of on
    once or our she since so solve some suppose that the their then there these they this those to today was we were
    what when where which while who why will with write yesterday you your
""".split()

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—€£¥°"
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))
_BLOOM_FILTER_BITS = 26
_WINDOW_SCHEMA = "doc_id long, n_tokens long, start long, key long, slots array<long>"


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for reporting a template match as a benchmark leak.

    Attributes:
        window: Window size in tokens. A shorter item matches only in full and verbatim.
        min_literals: A window with fewer non-slot tokens matches only if its slot values are identical.
        min_tokens: Minimum number of an item's tokens that must match. A shorter item must match in full.
        min_consistency: Minimum ratio of distinct slot values, on the side that has fewer, to
            distinct (item value, document value) pairs. The ratio is 1 for a one-to-one mapping.
    """

    window: int = 8
    min_literals: int = 3
    min_tokens: int = 13
    min_consistency: float = 0.9


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Find the items of ``benchmark`` (columns ``item_id`` and ``text``) that are leaked in each document.

    Case, whitespace and punctuation around words are ignored. Null or empty texts on either side
    never match, nor do items with a null id. Rows with the same id produce a single result covering
    all of them; see the package docstring for other edge cases.

    Returns:
        One row per document with ``doc_id``, ``contaminated``, the sorted ``item_ids``, ``matched_tokens``
        summed over those items, and ``reparameterised``, true if any matched with different slot values.
    """
    ship_package_to_workers(docs.sparkSession)
    # Names can't be detected in an all-lowercase or all-uppercase copy, so also index each item in lowercase.
    case_variants = select_texts(
        benchmark.selectExpr(
            "item_id AS doc_id", "explode(array(text, lower(text))) AS text"
        )
    )
    item_windows = case_variants.mapInArrow(
        partial(_item_windows, matching), _WINDOW_SCHEMA
    ).distinct()
    item_windows = stage(
        item_windows.toDF("item_id", "item_tokens", "item_start", "key", "item_slots")
    )
    short_item_lengths = (
        item_windows.filter(f"item_tokens < {matching.window}")
        .select("item_tokens")
        .distinct()
    )
    widths = [
        matching.window,
        *(row["item_tokens"] for row in short_item_lengths.collect()),
    ]
    doc_windows = select_texts(docs).mapInArrow(
        partial(_document_windows, matching, widths, _build_bloom_filter(item_windows)),
        _WINDOW_SCHEMA,
    )
    leaks = aggregate_by(
        _find_leaked_items(join_lookup(doc_windows, item_windows, ["key"]), matching),
        ["doc_id"],
        item_ids="sort_array(collect_list(item_id))",
        matched_tokens="sum(matched_tokens)",
        reparameterised="bool_or(reparameterised)",
    )
    return (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def _find_leaked_items(matches: DataFrame, matching: TemplateMatchConfig) -> DataFrame:
    """Return one row per document and leaked item. Aggregation state is bounded by the item's length."""
    alignments = aggregate_by(
        with_columns(matches, shift="start - item_start"),
        ["doc_id", "item_id", "item_tokens", "shift"],
        starts="collect_set(item_start)",
        verbatim_starts="collect_set(item_start) FILTER (WHERE item_slots = slots)",
        pairs="array_distinct(flatten(collect_set(arrays_zip(item_slots, slots))))",
    )
    num_slot_values = "least(size(array_distinct(pairs.item_slots)), size(array_distinct(pairs.slots)))"
    is_consistent = (
        f"{num_slot_values} >= {literal(matching.min_consistency)} * size(pairs)"
    )
    span = f"sequence(start, start + least(item_tokens, {matching.window}) - 1)"
    positions = f"array_distinct(flatten(transform(if({is_consistent}, starts, verbatim_starts), start -> {span})))"
    flagged = with_columns(
        alignments,
        changed=f"{is_consistent} AND exists(pairs, pair -> pair.item_slots != pair.slots)",
    )
    return aggregate_by(
        with_columns(flagged, token=f"explode({positions})"),
        ["doc_id", "item_id"],
        matched_tokens="size(collect_set(token))",
        needed=f"least(min(item_tokens), {matching.min_tokens})",
        reparameterised="bool_or(changed)",
    ).filter("matched_tokens >= needed")


def _build_bloom_filter(item_windows: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a fixed 8 MB Bloom filter of the item windows, used to prefilter document windows."""
    bitmask = (
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    filter_words = aggregate_by(
        item_windows,
        [f"shiftrightunsigned(key, {70 - _BLOOM_FILTER_BITS})"],
        bits=f"bit_or({bitmask})",
    ).toArrow()
    bloom_filter = np.zeros(1 << _BLOOM_FILTER_BITS - 6, np.int64)
    bloom_filter[filter_words[0].to_numpy()] = filter_words["bits"].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(
        bloom_filter.view(np.uint64)
    )


def _probe_bloom_filter(screen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    filter_words = screen[(keys >> 70 - _BLOOM_FILTER_BITS).view(np.int64)]
    return np.flatnonzero(
        filter_words >> (keys & 63) & filter_words >> (keys >> 6 & 63) & 1
    )


def _item_windows(
    matching: TemplateMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """All windows of the items. One that is shorter than a window is a narrower window of its own."""
    for batch in split_batches(batches):
        words, token_types = _canonicalise(batch["text"])
        for width in range(1, matching.window + 1):
            windows = _build_window_batch(
                batch["doc_id"], words, token_types, matching, width, None
            )
            yield (
                windows
                if width == matching.window
                else windows.filter(pc.equal(windows["n_tokens"], width))
            )


def _document_windows(
    matching: TemplateMatchConfig,
    widths: list[int],
    screen: Broadcast[np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, token_types = _canonicalise(batch["text"])
        yield from (
            _build_window_batch(
                batch["doc_id"], words, token_types, matching, width, screen.value
            )
            for width in widths
        )


def _build_window_batch(
    doc_ids: pa.Array,
    words: Words,
    token_types: np.ndarray,
    matching: TemplateMatchConfig,
    width: int,
    screen: np.ndarray | None,
) -> pa.RecordBatch:
    """Build the windows of ``width`` tokens that pass the optional Bloom filter ``screen``.

    Windows narrower than ``matching.window`` have no slots, to avoid false positives.
    """
    token_hashes = words.hashes()
    is_slot = (token_types > 0) & (width == matching.window)
    slots_before = lengths_to_offsets(is_slot)
    keys = window_hashes(
        np.where(is_slot, _PLACEHOLDERS[token_types], token_hashes), width
    )
    too_few_literals = (
        slots_before[width:] - slots_before[:-width] > width - matching.min_literals
    )
    np.copyto(keys, window_hashes(token_hashes, width), where=too_few_literals)
    starts = (
        np.arange(len(keys)) if screen is None else _probe_bloom_filter(screen, keys)
    )
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    is_within_doc = starts + width <= words.offsets[doc_indices + 1]
    starts = starts[is_within_doc]
    doc_indices = doc_indices[is_within_doc]
    positions = starts[:, None] + np.arange(width)
    slot_offsets = lengths_to_offsets(
        slots_before[starts + width] - slots_before[starts]
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "n_tokens": np.diff(words.offsets)[doc_indices],
        "start": starts - words.offsets[doc_indices],
        "key": keys[starts].view(np.int64),
        "slots": pa.ListArray.from_arrays(
            slot_offsets, token_hashes[positions[is_slot[positions]]].view(np.int64)
        ),
    }
    return pa.record_batch(columns)


def _canonicalise(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased, punctuation-trimmed tokens and their types: 0 literal, 1 number, 2 unit, 3 name."""
    words = Words.split(texts)
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    lowercased = pc.utf8_lower(trimmed)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(lowercased, pa.array(word_list, lowercased.type)).to_numpy(
            zero_copy_only=False
        )

    prefixes = pc.utf8_slice_codeunits(trimmed, 0, 2).dictionary_encode()

    def matches_prefix(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(prefixes.dictionary, pattern)
        return is_match.take(prefixes.indices).to_numpy(zero_copy_only=False)

    is_number = matches_prefix(r"^[0-9]") | is_in(NUMBER_WORDS)
    is_unit = is_in([*UNITS, *(f"{unit}s" for unit in UNITS)])
    is_name = matches_prefix(r"^\p{Lu}\p{Ll}") & ~is_in(COMMON_WORDS)
    words = words.respelled(lowercased)
    return (
        words,
        np.select([is_number, is_unit, is_name], [1, 2, 3]).astype(np.uint8)[
            words.codes
        ],
    )
