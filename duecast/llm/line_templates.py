"""Remove lines whose template recurs across documents, using a fixed-depth log parsing tree.

The tree follows He et al., "Drain: an online log parsing approach with fixed depth tree" (ICWS
2017): each line is routed to a leaf by its token count and then by its leading tokens. Instead of
merging a leaf's lines in arrival order, this module counts the documents for each token at each
position. Tokens that are much rarer than the rest of their line are variable fields. Templates are
therefore independent of row order and partitioning, and no leaf has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    with_columns,
    literal,
    union_by_name,
    aggregate_by,
)
from duecast.llm.corpus import stage
from duecast.llm.lines import ROW_KEY, LinedDocuments
from duecast.llm.text_sql import let, normalise_whitespace
from duecast.operators.joins import ROWS_PER_TASK, join_lookup
from duecast.storage.scratch import scratch_scope

WILDCARD = "<*>"

# Numbers, times, ids, email addresses and URLs are variable at any position. Matches include the leading space.
_VARIABLE_TOKEN_PATTERN = literal(r" [^ 0-9@:]*+[^ ]*?(?:[0-9@]|://)[^ ]*")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree depth and thresholds for recurring templates.

    Attributes:
        leading_tokens: Number of tree levels below the token count level.
        min_similarity: Minimum fraction of a line's tokens that must recur in its leaf for the line
            to have a template. Tokens that are always variable are excluded.
        min_documents: Minimum document count for a token or template to be considered recurring.
        long_tokens: A template with at least this many constant tokens is unlikely to match by
            chance, so it needs only two documents to be considered recurring.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.6
    min_documents: int = 10
    long_tokens: int = 8


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Drop lines that match a recurring template.

    With ``keep_first``, each template's lines are kept in the document with the smallest id. This
    always applies to long templates found in fewer than ``min_documents`` documents, which are copied
    passages rather than boilerplate.

    Blank lines and lines with only variable tokens are never dropped. A template is counted once per
    id, even if the document or its row is duplicated. Null texts become empty strings. Every input
    row produces an output row. See the package docstring for other edge cases.

    Returns:
        The input columns with cleaned ``text``, followed by ``n_removed_lines`` and the sorted
        ``templates`` of the removed lines. These overwrite input columns with the same names.
    """
    lined_docs = LinedDocuments.of(docs)
    with scratch_scope() as scope:
        lines = stage(_filter_frequent_leaf_lines(lined_docs.lines(), config))
        templates = stage(_extract_templates(lines, config))
        line_hashes = lines.select(*ROW_KEY, "line_no", "shape_hash")
        parsed = stage(
            join_lookup(line_hashes, templates, ["shape_hash"]).drop("shape_hash")
        )
        counts = aggregate_by(
            parsed,
            ["template"],
            documents="count(DISTINCT doc_id)",
            first_id="min(doc_id)",
        )
        n_constants = f"size(array_remove(split(template, ' '), '{WILDCARD}'))"
        recurring = join_lookup(
            parsed,
            stage(counts.filter(_is_recurring(config, "documents", n_constants))),
            ["template"],
        )
        is_exempt = f"doc_id = first_id AND ({literal(keep_first)} OR documents < {config.min_documents})"
        dropped = recurring.filter(f"NOT ({is_exempt})")
        removals_by_row = aggregate_by(
            dropped,
            ROW_KEY,
            removed="collect_set(line_no)",
            found="collect_set(template)",
        )
        removals = scope.keep(removals_by_row)
    return lined_docs.without(
        removals, templates="coalesce(sort_array(found), array())"
    )


def _is_recurring(config: TemplateTreeConfig, n_documents: str, n_tokens: str) -> str:
    """Build a SQL predicate for whether a template recurs, given its document count and maximum constant tokens."""
    return f"{n_documents} >= {config.min_documents} OR ({n_documents} >= 2 AND {n_tokens} >= {config.long_tokens})"


def _mask_variable_tokens(normalised_line: str) -> str:
    return f"ltrim(regexp_replace(concat(' ', {normalised_line}), {_VARIABLE_TOKEN_PATTERN}, ' {WILDCARD}'))"


def _filter_frequent_leaf_lines(
    lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep lines whose leaf meets the document threshold, adding the masked line as ``shape``.

    Most prose falls into infrequent leaves. Scanning it twice is cheaper than shuffling or storing it,
    and tokens are counted from the number of spaces to avoid splitting it.
    """
    masked_prefix = _mask_variable_tokens(
        f"substring_index(spaced, ' ', {config.leading_tokens})"
    )
    n_tokens = "octet_length(spaced) - octet_length(replace(spaced, ' ')) + 1"
    normalised = with_columns(
        lines, spaced=f"explode(array({normalise_whitespace('line')}))"
    ).filter("spaced != ''")
    normalised = with_columns(
        with_columns(normalised, n_tokens=f"explode(array({n_tokens}))"),
        leaf=f"xxhash64(n_tokens, {masked_prefix})",
    )
    leaves = aggregate_by(
        normalised,
        ["leaf"],
        documents="count(DISTINCT doc_id)",
        n_tokens="max(n_tokens)",
    )
    candidates = join_lookup(
        normalised,
        stage(
            leaves.filter(_is_recurring(config, "documents", "n_tokens")).select("leaf")
        ),
        ["leaf"],
    )
    masked = with_columns(candidates, shape=_mask_variable_tokens("spaced"))
    return masked.selectExpr(
        *ROW_KEY,
        "line_no",
        "leaf",
        "n_tokens",
        "shape",
        "unhex(md5(shape)) AS shape_hash",
    )


def _extract_templates(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``template`` for each ``shape_hash`` that has one.

    A line's ``level`` is the support reached by a ``min_similarity`` fraction of its tokens. Tokens
    with support above half that level are constant. If the level is at least ``min_documents``, their
    support must be as well.
    """
    shapes = stage(
        aggregate_by(
            lines,
            ["leaf", "n_tokens", "shape_hash", "shape"],
            documents="count(DISTINCT doc_id)",
        )
    )
    leaf_sizes = aggregate_by(shapes, ["leaf"], tokens="sum(n_tokens)")
    large_leaves = stage(leaf_sizes.filter(f"tokens > {ROWS_PER_TASK}").select("leaf"))
    support_dfs = [
        _support_within_tasks(
            join_lookup(shapes, large_leaves, ["leaf"], "left_anti"), config
        )
    ]
    if not large_leaves.isEmpty():
        support_dfs.append(
            _support_across_tasks(
                join_lookup(shapes, large_leaves, ["leaf"], "left_semi"), config
            )
        )
    keys = ["shape_hash", "leaf", "n_tokens", "quorum"]
    collect_expr = "collect_list(struct(place, token, support))"
    shape_support = union_by_name(
        aggregate_by(fields, keys, recurring=f"sort_array({collect_expr})")
        for fields in support_dfs
    )
    shape_support = shape_support.filter("size(recurring) >= quorum")
    level = "element_at(sort_array(recurring.support, false), quorum)"
    has_min_support = (
        f"level < {config.min_documents} OR field.support >= {config.min_documents}"
    )
    constants = let(
        "level",
        level,
        f"filter(recurring, field -> 2 * field.support > level AND ({has_min_support}))",
    )
    return shape_support.selectExpr(
        "shape_hash",
        f"{let('constants', constants, _render_template('constants'))} AS template",
    )


def _explode_fields(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Explode each shape into one row per unmasked token. ``field`` hashes the leaf, position and token."""
    tokenized = with_columns(shapes, tokens="explode(array(split(shape, ' ')))")
    min_recurring = f"greatest(1, ceil({config.min_similarity} * size(array_remove(tokens, '{WILDCARD}'))))"
    with_threshold = with_columns(
        tokenized, quorum=f"explode(array(int({min_recurring})))"
    )
    fields = with_threshold.selectExpr(
        "*", "posexplode(tokens) AS (place, token)"
    ).filter(f"token != '{WILDCARD}'")
    return with_columns(fields, field="xxhash64(leaf, place, token)")


def _support_within_tasks(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the recurring :func:`_explode_fields` rows and their ``support``, for leaves that fit in one task.

    Shuffling whole shapes by leaf moves far less data than shuffling one row per token, and the same
    shuffle serves both the count and the later grouping by shape. The partitions grow when exploded,
    so the partition count is set explicitly to stop Spark from coalescing them.
    """
    n_partitions = int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = _explode_fields(shapes.repartition(n_partitions, "leaf"), config)
    with_support = with_columns(
        fields, support="sum(documents) OVER (PARTITION BY field, leaf)"
    )
    return with_support.filter(_is_recurring(config, "support", "n_tokens"))


def _support_across_tasks(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute the same result as :func:`_support_within_tasks` for leaves with too many tokens for one task."""
    fields = _explode_fields(shapes, config)
    support = aggregate_by(
        fields, ["field"], support="sum(documents)", n_tokens="max(n_tokens)"
    )
    support = support.filter(_is_recurring(config, "support", "n_tokens")).drop(
        "n_tokens"
    )
    return join_lookup(fields, stage(support), ["field"])


def _render_template(constants: str) -> str:
    gap = f"field.place - coalesce(get({constants}, k - 1).place, -1) - 1"
    parts = f"transform({constants}, (field, k) -> concat(repeat('{WILDCARD} ', {gap}), field.token))"
    return f"concat(array_join({parts}, ' '), repeat(' {WILDCARD}', n_tokens - 1 - element_at({constants}, -1).place))"
