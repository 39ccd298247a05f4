"""Tokenization fast path for *plain words*: a space or newline followed by Latin, Greek or Cyrillic letters.

These words go directly to the BPE model, since normalizing and pre-tokenizing them costs more than the merges do.
"""

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

from duecast.llm.arrays import binary_column, flat_bytes, lengths_to_offsets
from duecast.llm.piece_cache import Encoded

# Unicode normalization never composes two letters below this code point into one.
_END_OF_LETTERS = 0x530
_OTHER, _BLANK, _LETTER = range(3)
_WORDS_PER_TEXT = 50

# Tokenizer steps and regex patterns that never split a run of letters and map each letter independently.
_LETTERWISE_STEPS = {"NFC", "Lowercase", "ByteLevel", "Whitespace", "WhitespaceSplit"}
_LETTERWISE_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


class PlainWordEncoder:
    """Encodes plain words using a per-character lookup table in place of normalization and pre-tokenization.

    The fast path is disabled if the tokenizer could split a plain word, map its letters based on context,
    or match an added token inside it.
    """

    def __init__(self, tokenizer: Tokenizer, config_json: str):
        char_map = (
            _spelling(tokenizer)
            if _supports_plain_words(tokenizer, json.loads(config_json))
            else {}
        )
        self._spelling = pa.array(
            [
                char_map.get(chr(code_point), "")
                for code_point in range(_END_OF_LETTERS + 1)
            ]
        )
        self._kinds = np.full(len(self._spelling), _OTHER, np.uint8)
        for char in char_map:
            self._kinds[ord(char)] = _BLANK if char.isspace() else _LETTER
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit(" ")
        vocab = self._merger.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = [
            len(token.removesuffix(suffix).encode()) for token in vocab
        ]

    def spell(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the pieces that are plain words, and those words pre-tokenized for the model.

        Every piece must be non-empty. Each returned word is prefixed with a space delimiter.
        """
        data, offsets = flat_bytes(pieces)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = offsets - np.searchsorted(np.flatnonzero(data >> 6 == 0b10), offsets)
        char_classes = self._kinds.take(code_points, mode="clip")
        lengths = np.diff(offsets)
        non_letter_counts = np.diff(
            np.searchsorted(np.flatnonzero(char_classes != _LETTER), offsets)
        )
        is_plain = (
            (char_classes[offsets[:-1]] == _BLANK)
            & (non_letter_counts == 1)
            & (lengths > 1)
        )
        mapped_bytes, char_offsets = flat_bytes(
            self._spelling.take(code_points[np.repeat(is_plain, lengths)])
        )
        return is_plain, binary_column(
            mapped_bytes, char_offsets[lengths_to_offsets(lengths[is_plain])]
        )

    def tokenize(self, words: pa.Array) -> Encoded:
        """Return the token ids and per-word token counts for words from :meth:`spell`.

        Words are concatenated for encoding, and their boundaries are recovered from the token byte lengths.
        """
        data, offsets = flat_bytes(words)
        chunk_offsets = [*offsets[:-1:_WORDS_PER_TEXT].tolist(), len(data)]
        texts = [
            data[start:end].tobytes().decode() for start, end in pairwise(chunk_offsets)
        ]
        encodings = (
            self._merger.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)),
            offsets - np.arange(len(offsets)),
        )
        return ids, np.diff(bounds)


def _supports_plain_words(tokenizer: Tokenizer, config: dict) -> bool:
    return (
        isinstance(tokenizer.model, BPE)
        and not tokenizer.model.continuing_subword_prefix
        and tokenizer.pre_tokenizer is not None
        and all(
            _is_letterwise(config.get(step)) for step in ("normalizer", "pre_tokenizer")
        )
        and all(
            re.search(r"[<\[|]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _is_letterwise(step: dict | None) -> bool:
    if step is None:
        return True
    if step.get("type") == "Sequence":
        return all(
            map(
                _is_letterwise,
                step.get("normalizers", []) + step.get("pretokenizers", []),
            )
        )
    return (
        step.get("type") in _LETTERWISE_STEPS
        or step.get("pattern", {}).get("Regex") in _LETTERWISE_PATTERNS
    )


def _spelling(tokenizer: Tokenizer) -> dict[str, str]:
    """Map space, newline and each letter to its pre-tokenized form, skipping out-of-vocabulary characters.

    The values for space and newline are prefixed with a space delimiter.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model

    def pre_tokenize(text: str) -> list[str]:
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    def is_single_known_word(words: list[str]) -> bool:
        tokens = (
            char + suffix
            for char in "".join(words)
            for suffix in ("", model.end_of_word_suffix or "")
        )
        return (
            len(words) == 1
            and " " not in words[0]
            and None not in map(model.token_to_id, tokens)
        )

    if pre_tokenize("a") != ["a"]:
        return {}
    whitespace_map = {
        c: f" {words[0][:-1]}"
        for c in " \n"
        if is_single_known_word(words := pre_tokenize(f"{c}a"))
    }
    letters = filter(str.isalpha, map(chr, range(_END_OF_LETTERS)))
    return whitespace_map | {
        c: words[0][1:-1]
        for c in letters
        if is_single_known_word(words := pre_tokenize(f"a{c}a"))
    }
