"""Split documents into lines and reassemble them with selected lines removed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import with_columns
from duecast.llm.corpus import select_texts
from duecast.llm.text_sql import let, split_lines, quote_identifier

# The content hash distinguishes rows with the same id.
ROW_KEY = ["doc_id", "content_hash"]


@dataclass(frozen=True)
class LinedDocuments:
    """Documents prepared for line-level processing, with input columns aliased to avoid name collisions.

    Attributes:
        rows: ``ROW_KEY``, ``text``, the hashed ``host``, and the aliased input columns.
        names: The original names of the input columns.
    """

    rows: DataFrame
    names: list[str]

    @classmethod
    def of(cls, docs: DataFrame, host_column: str | None = None) -> "LinedDocuments":
        """Wrap ``docs``. Without ``host_column``, all documents share one host. Null is a separate host."""
        host_hash = f"xxhash64(CAST({quote_identifier(host_column) if host_column else 'NULL'} AS STRING))"
        aliased_columns = (
            f"{quote_identifier(name)} AS aside_{index}"
            for index, name in enumerate(docs.columns)
        )
        rows = select_texts(docs, f"{host_hash} AS host", *aliased_columns)
        return cls(
            with_columns(rows, content_hash="xxhash64(host, text)"), docs.columns
        )

    def lines(self) -> DataFrame:
        """Return one row per line with ``ROW_KEY``, ``host``, a zero-based ``line_no`` and ``line``."""
        return self.rows.selectExpr(
            *ROW_KEY, "host", f"posexplode({split_lines('text')}) AS (line_no, line)"
        )

    def without(self, removals: DataFrame, **columns: str) -> DataFrame:
        """Join ``removals`` on ``ROW_KEY`` and drop the lines whose numbers appear in its ``removed`` column.

        Adds ``n_removed_lines`` and ``columns``. Like ``text``, they overwrite input columns with the same names.
        """
        retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
        cleaned_text = let(
            "lines",
            split_lines("text"),
            f"array_join(transform({retained_indices}, i -> lines[i]), chr(10))",
        )
        result_exprs = {
            "text": f"if(removed IS NULL, text, {cleaned_text})",
            "n_removed_lines": "CAST(coalesce(array_size(removed), 0) AS BIGINT)",
            **columns,
        }
        input_exprs = {
            name: result_exprs.pop(name.lower(), f"aside_{index}")
            for index, name in enumerate(self.names)
        }
        joined = self.rows.join(removals, ROW_KEY, "left")
        return joined.select(
            *(
                F.expr(expr).alias(name)
                for name, expr in (input_exprs | result_exprs).items()
            )
        )
