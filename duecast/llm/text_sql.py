"""SQL expression builders for text processing."""

from duecast.functions.expressions import literal

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]+")


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def split_words(text: str) -> str:
    """Split ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, {_WORD_PATTERN}, 0)"


def normalise_whitespace(text: str) -> str:
    """Collapse ASCII whitespace to single spaces and trim. Substring checks let most texts skip the slower regex."""
    needs_regex = " OR ".join(
        f"contains({text}, {sep})"
        for sep in ("'  '", *(f"chr({code})" for code in range(9, 14)))
    )
    return f"trim(if({needs_regex}, regexp_replace({text}, {_WHITESPACE_PATTERN}, ' '), {text}))"


def has_word(text: str) -> str:
    """Check whether ``text`` contains any character other than ASCII whitespace."""
    return f"({text} RLIKE {_WORD_PATTERN})"


def split_lines(text: str) -> str:
    """Split ``text`` on line feeds, keeping empty lines."""
    return f"split({text}, chr(10))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once.

    An intermediate column isn't enough: the optimizer may inline it into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
