"""Detect license statements using prioritised signature rules.

Rules match against normalised text (lowercase words separated by single spaces), so they can ignore
punctuation, comment markers and line breaks: "Apache-2.0" becomes "apache 2 0". A rule runs only on
texts that contain its keyword, so hundreds of rules cost about as much as splitting the text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.llm.arrays import split_batches
from duecast.llm.corpus import ship_package_to_workers, select_texts

# Label for rules that match known false positives in order to suppress other detections.
NO_LICENSE = "-"

# Every occurrence of these phrases is reported, regardless of which rules match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
_KEYWORD = re.compile(r"(?:^|(?<= ))<([^<>\s]+)>(?= |\( |$)")
_RESULT_SCHEMA = """doc_id long, n_words long, phrases array<struct<label: string, start: long>>,
    detections array<struct<label: string, start: long, end: long, priority: int, rule: int>>"""


@dataclass(frozen=True)
class Rule:
    """A word-level regular expression whose matches always contain one of the ``keywords``."""

    label: str
    priority: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]

    @classmethod
    def of(cls, label: str, priority: int, signature: str) -> "Rule":
        """Compile a rule from a signature.

        The keyword is marked as ``<word>`` or ``<word|other>`` and must be a whole word outside any group.
        """
        keyword = _KEYWORD.search(signature)
        top_level = _KEYWORD.sub("<>", signature)
        while (stripped := re.sub(r"\([^()]*\)", "", top_level)) != top_level:
            top_level = stripped
        if keyword is None or "<>" not in top_level or "|" in top_level:
            raise ValueError(
                f"not every match of this signature would hold a keyword: {signature}"
            )
        pattern = _KEYWORD.sub(r"(?:\1)", signature)
        return cls(
            label,
            priority,
            tuple(keyword[1].encode().split(b"|")),
            re.compile(f" (?=({pattern}) )".encode()),
        )


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning words ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    priority: int
    rule: int


def read_rules(text: str | None = None) -> list[Rule]:
    """Parse one rule per line as priority, label and signature. Defaults to ``license_rules.txt``."""
    if text is None:
        text = (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    entries = (
        line.split(maxsplit=2)
        for line in text.splitlines()
        if line.strip() and not line.startswith("#")
    )
    return [
        Rule.of(label, int(priority), signature.strip())
        for priority, label, signature in entries
    ]


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Return non-overlapping detections sorted by start position.

    A detection contained in a longer one is suppressed, since the longer is more specific. Identical
    or partially overlapping spans are resolved by higher priority, then longer span, then earlier rule.
    """
    outermost, max_end = [], 0
    for match in sorted(
        detections,
        key=lambda match: (match.start, -match.end, -match.priority, match.rule),
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, covered = [], bytearray(max_end)
    for match in sorted(
        outermost,
        key=lambda match: (-match.priority, match.start - match.end, match.rule),
    ):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(
        (match for match in selected if match.label != NO_LICENSE),
        key=lambda match: match.start,
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Find the license statements in each document without a shuffle.

    Null and empty texts have no words or matches. Every input row produces an output row, including
    rows with duplicate ids. See the package docstring for other edge cases.

    Returns:
        For each row, ``doc_id``, ``n_words``, all occurrences of ``phrases`` with their labels, and the
        ``detections`` remaining after :func:`resolve_overlaps`. Positions are zero-based word offsets.
    """
    ship_package_to_workers(docs.sparkSession)
    rule_index = _KeywordRuleIndex(read_rules() if rules is None else rules)
    phrase_index = _KeywordRuleIndex(
        [_phrase_rule(phrase, label) for phrase, label in phrases.items()]
    )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_document(doc_id: int, text: bytes) -> dict:
        words = text.translate(_NORMALISATION_TABLE).split()
        return {
            "doc_id": doc_id,
            "n_words": len(words),
            "phrases": [
                (match.label, match.start) for match in phrase_index.matches(words)
            ],
            "detections": resolve_overlaps(rule_index.matches(words)),
        }

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            yield pa.RecordBatch.from_pylist(
                list(map(scan_document, batch["doc_id"].to_pylist(), texts)), schema
            )

    return select_texts(docs).mapInArrow(scan_batches, _RESULT_SCHEMA)


class _KeywordRuleIndex:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._numbers_by_keyword: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._numbers_by_keyword[keyword].append(rule_id)
        self._keywords = frozenset(self._numbers_by_keyword)

    def matches(self, words: list[bytes]) -> Iterator[Detection]:
        """Yield all matches, including overlapping ones, of the rules whose keyword appears in ``words``."""
        matched_keywords = self._keywords.intersection(words)
        rule_ids = {
            rule_id
            for keyword in matched_keywords
            for rule_id in self._numbers_by_keyword[keyword]
        }
        text = b" ".join([b"", *words, b""]) if rule_ids else b""
        for rule_id in sorted(rule_ids):
            rule = self._rules[rule_id]
            start = 0
            byte_offset = 0
            for match in rule.pattern.finditer(text):
                start = start + text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield Detection(
                    rule.label,
                    start,
                    start + match[1].count(b" ") + 1,
                    rule.priority,
                    rule_id,
                )


def _phrase_rule(phrase: str, label: str) -> Rule:
    *leading, last = phrase.encode().translate(_NORMALISATION_TABLE).split()
    return Rule.of(label, 0, b" ".join([*leading, b"<" + last + b">"]).decode())
