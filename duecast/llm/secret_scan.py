"""Credential scanning: a high-recall regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings, then compiled to a single SQL expression, so
scanning uses only built-in functions.
"""

import re
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal
from duecast.llm.corpus import stage, select_texts
from duecast.llm.text_sql import let, quote_identifier
from duecast.storage.scratch import scratch_scope

CONTEXT_CHARS = 48

_SECRET_WORDS = (
    r"secret|token|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth"
)

# Java only supports bounded lookbehinds. These are expensive, so each is guarded by a cheap lookaround.
_URL_USER = r"://[^\s/:]{0,256}:"
_SECRET_NAME = rf"(?i:{_SECRET_WORDS})[\w.-]{{0,48}}[\"']?\]?[ \t]{{0,32}}"
_ASSIGNMENT = r"[=:]>?[ \t]{0,32}[\"']?"

_CANDIDATE = literal(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    r"|(?<![\w+/-])(?:"
    rf"(?<=:)(?<={_URL_USER})[^\s/\"]+(?=@)"
    r"|(?=[\w+/-]{16})(?=[\w+/-]+?[0-9A-Z])[\w+/-]++(?:\.[\w+/-]{8,}+){0,2}(?:={1,2}(?![\w\"']))?"
    r"|(?<=[=:] ?[\"']|= ?|: )[^\s\"',;=:]{8,}+"
    rf"|(?<!\w )(?=[^\s>])(?<={_ASSIGNMENT})(?<={_SECRET_NAME}:?{_ASSIGNMENT})"
    rf"(?![\w&.-]*{_SECRET_NAME}[=:])[^\s\"',;=:]++"
    r")"
)

# Words that are common in identifiers, paths and placeholders, but rare in random strings.
DICTIONARY = """
    access account action admin agent alpha api app array asset auth back base beta block body buffer build button
    cache call change check child class click client cloud code color com common component config connect const
    content context control copy core count create current customer data date debug default delete demo detail dev
    device display doc domain down dummy edit element email enter env error event example export factory fake false
    field file filter first form from function get global group handle head hello help here home host html http image
    import index info init input insert item java json key label last layout level lib line link list load local log
    main make manage map max message method model module name net new next node none null number object open option
    order org out page param parent parse pass path placeholder port post print private process prod profile project
    property public query read record redacted release remove replace report request resource response result return
    root run sample script search secret select send server service session set size source src start state static
    status store stream string style system table target task temp test text the this time title token tool true type
    update url user util valid value version view web window with word work world write your
""".split()

_KNOWN_PREFIX = r"^(?:A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k[-_]|npm_|hf_|eyJ|-----BEGIN)"
_HARMLESS_WORDS = r"\bsha\d*\b|md5|commit|checksum|digest|hash\b|etag|integrity|revision|uuid|[_\s]id\b|card|order"
_PLACEHOLDER_WORDS = r"example|sample|dummy|fake|placeholder|changeme|your[_ -]|xxxx"
_EXAMPLE_PATH = (
    r"(?:^|[/_.-])(?:tests?|fixtures?|examples?|samples?|mocks?|docs?)(?:$|[/_.-])"
)
_RUN_OF_ONE_CLASS = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def _char_fraction(pattern: str, value: str = "candidate") -> str:
    return f"1 - length(regexp_replace({value}, {literal(pattern)}, '')) / greatest(length(candidate), 1)"


def _matches_lowercase(value: str, pattern: str) -> str:
    return f"lower({value}) RLIKE {literal(pattern)}"


FEATURES = {
    "length": "length(candidate)",
    "digit_share": _char_fraction("[0-9]"),
    "upper_share": _char_fraction("[A-Z]"),
    "hex_share": _char_fraction("[0-9a-fA-F]"),
    "foreign_share": _char_fraction(r"[^\x00-\x7F]"),
    "separator_share": _char_fraction("[-_/.]"),
    "class_transitions": f"regexp_count(candidate, '{_RUN_OF_ONE_CLASS}') / greatest(length(candidate), 1)",
    "stalled_transitions": _char_fraction(r"(.)(?=\1)"),
    "dictionary_coverage": _char_fraction(
        "|".join(sorted(DICTIONARY, key=len, reverse=True)), "lower(candidate)"
    ),
    "known_prefix": f"candidate RLIKE {literal(_KNOWN_PREFIX)}",
    "path_of_examples": _matches_lowercase("path", _EXAMPLE_PATH),
    "path_of_settings": _matches_lowercase(
        "path", r"\.env|config|settings|secret|credential|deploy"
    ),
    "path_generated": _matches_lowercase(
        "path", r"[.-]lock|\.sum$|\.min\.|vendor/|node_modules/"
    ),
    "secret_word_before": _matches_lowercase("right(before, 24)", _SECRET_WORDS),
    "harmless_word_before": _matches_lowercase("right(before, 24)", _HARMLESS_WORDS),
    "placeholder_word_near": _matches_lowercase(
        "concat(before, candidate, after)", _PLACEHOLDER_WORDS
    ),
    "assigned": _matches_lowercase("before", r"[=:] ?[\"']?\z"),
    "url_password": _matches_lowercase("before", rf"{_URL_USER}\z")
    + " AND startswith(after, '@')",
}


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. ``expression`` is SQL for the probability of a secret, given the ``FEATURES`` columns."""

    expression: str

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        num_trees: int = 24,
        max_depth: int = 8,
        max_rows: int = 20_000,
        seed: int = 7,
    ) -> "SecretForest":
        """Train on reviewed findings with ``candidate``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

        At most ``max_rows`` findings are sampled by hash. Unlabelled rows are skipped, and other nulls
        are treated as empty strings. If no rows are labelled, the forest scores every candidate as 1.
        """
        labelled = _with_context(
            findings.filter("is_secret IS NOT NULL"),
            "CAST(is_secret AS DOUBLE) AS label",
        )
        # Downsample first so that each partition doesn't send ``max_rows`` rows to the final top-N task.
        fraction = literal(2 * max_rows / max(labelled.count(), 1))
        hashed = with_columns(
            labelled, draw=f"shiftrightunsigned(xxhash64({seed}, *), 11) / {2**53}"
        )
        sample = hashed.filter(f"draw < {fraction}").orderBy("draw").limit(max_rows)
        with scratch_scope():
            train_df = stage(_with_features(sample).select("label", *FEATURES))
            if train_df.isEmpty():
                return cls("1D")
            # With 0/1 labels, variance gives the same splits as Gini impurity, and leaf values are probabilities.
            regressor = RandomForestRegressor(
                numTrees=num_trees,
                maxDepth=max_depth,
                minInstancesPerNode=2,
                featureSubsetStrategy="sqrt",
                seed=seed,
            )
            model = regressor.fit(
                VectorAssembler(
                    inputCols=list(FEATURES), outputCol="features"
                ).transform(train_df)
            )
        tree_exprs = ", ".join(_tree_to_sql(tree.toDebugString) for tree in model.trees)
        return cls(
            f"aggregate(array({tree_exprs}), 0D, (total, vote) -> total + vote) / {num_trees}"
        )

    def score(self, findings: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and a ``score`` per finding. Requires ``candidate``, ``before``, ``after`` and ``path``."""
        aliases = (f"{name} AS carried_{name}" for name in keep_cols)
        features = _with_features(_with_context(findings, *aliases))
        return features.selectExpr(
            *(f"carried_{name} AS {name}" for name in keep_cols),
            f"{self.expression} AS score",
        )


def find_candidates(docs: DataFrame, path_column: str | None = "source") -> DataFrame:
    """Find candidates for review: private keys, URL passwords, assigned values, and long tokens with digits or capitals.

    An assigned value must have at least 8 characters, unless its variable name suggests a secret.

    Returns:
        ``doc_id``, ``path``, the ``candidate``, its zero-based character offset ``start``, and up to
        ``CONTEXT_CHARS`` characters of context ``before`` and ``after`` it, truncated at adjacent candidates.
    """
    path = f"CAST({quote_identifier(path_column) if path_column else 'NULL'} AS STRING) AS path"
    matches = with_columns(
        select_texts(docs, path),
        found=f"explode(array(regexp_extract_all(text, {_CANDIDATE}, 0)))",
    )
    finding = f"""named_struct('number', i, 'candidate', candidate, 'advance', length(gaps[i]) + length(candidate),
        'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS}))"""
    findings_expr = let(
        "gaps",
        f"split(text, {_CANDIDATE})",
        f"transform(found, (candidate, i) -> {finding})",
    )
    hashed = with_columns(
        matches.filter("size(found) > 0"),
        content_hash="explode(array(xxhash64(path, text)))",
    )
    findings = hashed.selectExpr(
        "doc_id", "path", "content_hash", f"inline({findings_expr})"
    ).distinct()
    end = "sum(advance) OVER (PARTITION BY doc_id, content_hash ORDER BY number)"
    return findings.selectExpr(
        "doc_id",
        "path",
        "candidate",
        f"{end} - length(candidate) AS start",
        "before",
        "after",
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the candidates that score at least ``threshold``, omitting the secret values.

    Null and empty texts produce no findings, a null path is treated as empty, and duplicate rows are
    reported once. See the package docstring for other edge cases.

    Returns:
        One row per finding with ``doc_id``, ``start`` and ``length`` in characters, its first four
        characters as a ``hint``, and the ``score``.
    """
    scored = forest.score(
        find_candidates(docs, path_column), "doc_id", "start", "candidate"
    )
    # Wrapping the score in explode() stops the optimizer from recomputing it in the filter.
    output_exprs = (
        "length(candidate) AS length",
        "left(candidate, 4) AS hint",
        "explode(array(score)) AS score",
    )
    return scored.selectExpr("doc_id", "start", *output_exprs).filter(
        f"score >= {literal(threshold)}"
    )


def _with_context(findings: DataFrame, *extra_exprs: str) -> DataFrame:
    context = (
        f"coalesce({name}, '') AS {name}"
        for name in ("candidate", "before", "after", "path")
    )
    return findings.selectExpr(*context, *extra_exprs)


def _with_features(findings: DataFrame) -> DataFrame:
    return with_columns(
        findings,
        **{name: f"CAST({value} AS DOUBLE)" for name, value in FEATURES.items()},
    )


def _tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string, which lists its nodes in preorder, to a SQL expression."""
    names = list(FEATURES)
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def parse() -> str:
        feature, threshold, prediction = next(nodes).groups()
        return (
            f"{prediction}D"
            if prediction
            else f"if({names[int(feature)]} <= {threshold}D, {parse()}, {parse()})"
        )

    return parse()
