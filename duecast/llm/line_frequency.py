"""Quality rules based on how much of a document is duplicated in other documents from the same host."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    with_columns,
    literal,
    named_struct,
    aggregate_by,
)
from duecast.llm.corpus import stage
from duecast.llm.lines import ROW_KEY, LinedDocuments
from duecast.llm.text_statistics import MEASURES, text_statistics
from duecast.operators.joins import join_lookup
from duecast.storage.scratch import scratch_scope

_NOT_LETTERS = literal(r"[^\p{L}\p{M}]+")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for removing boilerplate lines and rejecting documents.

    Attributes:
        max_line_documents: A line is removed if its document count within a host exceeds this value
            and ``max_line_share`` is also exceeded.
        max_line_share: The corresponding threshold as a fraction of the host's documents.
        max_removed_share: A document is flagged ``depleted`` if more than this fraction of its
            letters is removed.
        min_words: A document with fewer words fails the base rules.
        max_repeat_percent: A document with a higher percentage of its words in repeated windows
            fails the base rules.
        line_documents_ceiling: A line is removed if its document count within a host exceeds this
            value, regardless of ``max_line_share``.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.002
    max_removed_share: float = 0.7
    min_words: int = 20
    max_repeat_percent: int = 30
    line_documents_ceiling: int = 500


def apply_quality_rules(
    docs: DataFrame,
    host_column: str | None = "source",
    limits: QualityLimits = QualityLimits(),
    spare_originals: bool = False,
) -> DataFrame:
    """Remove each host's frequent lines and flag the documents that pass the quality rules.

    Lines are compared on their lowercased letters, ignoring differences in dates, counters,
    punctuation and spacing. Lines without letters are never removed. A line is counted once per id,
    even if the document or its row is duplicated, and a count equal to a limit does not exceed it.
    Null is treated as a separate host. Null and empty texts have no words and are rejected. Every
    input row produces an output row. See the package docstring for other edge cases.

    Every line of a heavily duplicated text is frequent, so all its copies are flagged ``depleted``.
    ``spare_originals`` retains one copy: a document keeps the frequent lines for which it has the
    smallest id in its host, provided that this prevents it from being flagged.

    Returns:
        The input columns with cleaned ``text``, followed by ``n_removed_lines``, the ``MEASURES`` of
        the original text, ``removed_share``, ``base_failed``, ``depleted`` and the final ``kept`` flag.
        These overwrite input columns with the same names.
    """
    lined_docs = LinedDocuments.of(docs, host_column)
    with scratch_scope() as scope:
        removals = scope.keep(
            _aggregate_line_removals(
                _flag_frequent_lines(lined_docs, limits), limits, spare_originals
            )
        )
    # Use a generator (inline) so that a downstream filter on ``kept`` doesn't recompute the statistics.
    with_stats = lined_docs.rows.selectExpr(
        "*", f"inline(array({text_statistics('text')}))"
    )
    base_failed = f"(n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words)"
    depleted = f"(coalesce(share, 0) > {literal(limits.max_removed_share)})"
    return replace(lined_docs, rows=with_stats).without(
        removals,
        **{name: name for name in MEASURES},
        removed_share="coalesce(share, 0)",
        base_failed=base_failed,
        depleted=depleted,
        kept=f"NOT ({base_failed} OR {depleted})",
    )


def _flag_frequent_lines(
    lined_docs: LinedDocuments, limits: QualityLimits
) -> DataFrame:
    """Return the lines that contain letters, with ``first_id`` set on the frequent ones.

    ``first_id`` is the smallest id among the host's documents that contain the line.

    Lines are shuffled as hashes only. The distinct count first partitions by line and document, so
    neither a large host nor a common line causes skew.
    """
    normalised = with_columns(
        lined_docs.lines(), letters=f"lower(regexp_replace(line, {_NOT_LETTERS}, ''))"
    )
    line_exprs = (
        "xxhash64(host, letters) AS line_hash",
        "length(letters) AS n_letters",
    )
    lines = stage(
        normalised.selectExpr(*ROW_KEY, "host", "line_no", *line_exprs)
    ).filter("n_letters > 0")
    host_counts = stage(
        aggregate_by(lined_docs.rows, ["host"], host_documents="count(DISTINCT doc_id)")
    )
    line_counts = aggregate_by(
        lines,
        ["host", "line_hash"],
        documents="count(DISTINCT doc_id)",
        first_id="min(doc_id)",
    )
    repeated = line_counts.filter(
        f"documents > {min(limits.max_line_documents, limits.line_documents_ceiling)}"
    )
    frequent = join_lookup(repeated, host_counts, ["host"]).filter(
        f"documents > least({literal(limits.max_line_share)} * host_documents, {limits.line_documents_ceiling})"
    )
    return join_lookup(
        lines, stage(frequent.select("line_hash", "first_id")), ["line_hash"], "left"
    )


def _aggregate_line_removals(
    lines: DataFrame, limits: QualityLimits, spare_originals: bool
) -> DataFrame:
    """For each affected document, return the line numbers to remove and their ``share`` of its letters."""
    candidates = aggregate_by(
        lines,
        ROW_KEY,
        frequent=_removal_struct("first_id IS NOT NULL"),
        borrowed=_removal_struct("first_id < doc_id"),
    )
    limit = literal(limits.max_removed_share)
    is_exempt = f"{literal(spare_originals)} AND frequent.share > {limit} AND borrowed.share <= {limit}"
    removals = with_columns(candidates, loss=f"if({is_exempt}, borrowed, frequent)")
    return removals.select(*ROW_KEY, "loss.*").filter("share > 0")


def _removal_struct(condition: str) -> str:
    return named_struct(
        removed=f"collect_set(line_no) FILTER (WHERE {condition})",
        share=f"sum(if({condition}, n_letters, 0)) / sum(n_letters)",
    )
