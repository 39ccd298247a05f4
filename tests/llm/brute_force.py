"""Brute-force reference implementations of the operators, over texts keyed by document ID."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def _remove_windows(items, starts, width):
    removed_positions = {start + offset for start in starts for offset in range(width)}
    removed_runs = (
        list(run)
        for is_removed, run in groupby(
            range(len(items)), removed_positions.__contains__
        )
        if is_removed
    )
    return [item for pos, item in enumerate(items) if pos not in removed_positions], [
        (run[0], len(run)) for run in removed_runs
    ]


def without_repeated_windows(texts, width):
    """Deduplicate word n-grams and return the remaining words and removed spans by document ID."""
    seen, result = {}, {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        first_occurrences = [
            seen.setdefault(window, (doc_id, pos))
            for pos, window in enumerate(sliding_windows(words, width))
        ]
        duplicate_starts = [
            pos
            for pos, occurrence in enumerate(first_occurrences)
            if occurrence != (doc_id, pos)
        ]
        result[doc_id] = _remove_windows(words, duplicate_starts, width)
    return result


def without_repeated_bytes(texts, width):
    """Drop byte windows seen in earlier documents and return the remaining bytes and removed spans by document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[pos : pos + width] for pos in range(len(data) - width + 1)]
        remaining_bytes, spans = _remove_windows(
            data, [pos for pos, window in enumerate(windows) if window in seen], width
        )
        result[doc_id] = bytes(remaining_bytes), spans
        seen.update(windows)
    return result


def components(ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def similarity_clusters(texts, width, threshold):
    """Cluster by Jaccard similarity and return the shingle count, component ID and degree by document ID."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(_ASCII_LOWER))
        shingle_sets[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )

    def is_similar(left, right):
        intersection_size = len(left & right)
        return intersection_size and Fraction(
            intersection_size, len(left) + len(right) - intersection_size
        ) >= Fraction(str(threshold))

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    }


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(sliding_windows(words, 8))
    remaining_words, _ = _remove_windows(
        words,
        [
            pos
            for pos, window in enumerate(sliding_windows(words, 8))
            if window_counts[window] > 1
        ],
        8,
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(words) - len(remaining_words),
    }


def find_phrase_matches(text, phrases):
    """Return the word count and a sorted list of ``(label, start)`` pairs, one per phrase match."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )
    matches = [
        (label, start)
        for phrase, label in phrases.items()
        for start, window in enumerate(sliding_windows(words, len(phrase.split())))
        if window == tuple(phrase.split())
    ]
    return len(words), sorted(matches)
