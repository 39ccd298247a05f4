"""Per-document text quality metrics, computed as a single SQL expression."""

from duecast.functions.expressions import literal, named_struct
from duecast.llm.text_sql import has_word, let, split_lines, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = literal("[#*$%&|<>]")


def text_statistics(text: str, repeat_window: int = 8) -> str:
    """Build a struct of the ``MEASURES`` for a non-null text.

    The fields count words, characters in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by any repeated n-gram of ``repeat_window`` words.
    """
    non_blank_lines = f"filter({split_lines(text)}, line -> {has_word('line')})"
    counts = (
        "size(words)",
        "length(concat_ws('', words))",
        f"regexp_count({text}, {_SYMBOL})",
        let("worded", non_blank_lines, "size(worded) - size(array_distinct(worded))"),
        _count_repeated_words("words", repeat_window),
    )
    fields = {name: f"CAST({count} AS BIGINT)" for name, count in zip(MEASURES, counts)}
    return let("words", split_words(text), named_struct(**fields))


def _count_repeated_words(words: str, ngram_size: int) -> str:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have none, so a cheaper hash check runs first.
    """
    ngram = f"concat_ws(' ', {', '.join(f'{words}[i + {shift}]' for shift in range(ngram_size))})"
    ngrams = f"transform(sequence(0, size({words}) - {ngram_size}), i -> {named_struct(content=ngram, start='i')})"
    duplicates = "filter(ordered, (w, k) -> w.content IN (get(ordered, k - 1).content, get(ordered, k + 1).content))"
    starts = let("ordered", f"sort_array({ngrams})", f"sort_array({duplicates}.start)")
    span_lengths = f"transform(starts, (start, k) -> least({ngram_size}, get(starts, k + 1) - start))"
    n_covered = let(
        "starts", starts, f"aggregate({span_lengths}, 0, (total, n) -> total + n)"
    )
    return f"if(size({words}) > {ngram_size} AND {_may_repeat(words, ngram_size)}, {n_covered}, 0)"


def _may_repeat(words: str, ngram_size: int) -> str:
    """Check for duplicate n-gram hashes, where n is the largest power of two not exceeding ``ngram_size``."""
    hashes = f"transform({words}, word -> xxhash64(word))"
    span = 1
    while 2 * span <= ngram_size:
        halves = f"slice(spans, 1, size(spans) - {span}), slice(spans, {span + 1}, size(spans))"
        hashes = let(
            "spans",
            hashes,
            f"zip_with({halves}, (one, next) -> shiftleft(one, {span}) ^ next)",
        )
        span *= 2
    return let("hashes", hashes, "size(array_distinct(hashes)) < size(hashes)")
