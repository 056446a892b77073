"""Counts that describe whole texts, for rules and models of their quality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoenrich.llm.words import Words, find_words, mix, range_hash, running_hash, BYTE_VALUES

_SYMBOL, _UPPER, _DIGIT, _SENTENCE_END, _LETTER = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SENTENCE_END[list(b".!?")] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

#: The counts, in the order of the columns; all are whole numbers.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_letters", "n_sentence_ends", "n_long_words", "n_bytes"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each text's offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key, how often it occurs and whether this is its first occurrence."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    sizes = np.diff(np.append(np.flatnonzero(new), len(keys)))
    count, first = np.empty(len(keys), dtype=np.int64), np.empty(len(keys), dtype=bool)
    count[order], first[order] = np.repeat(sizes, sizes), new
    return count, first


def _own(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, to count within each text in one go."""
    return hashes ^ mix(document.astype(np.uint64) + np.uint64(1))


def _repeated_words(words: Words, hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Per word, whether it lies in a 3-word window that its text holds twice or more."""
    inside = np.zeros(len(hashes), dtype=bool)
    if len(hashes) < 3:
        return inside
    sums = running_hash(hashes)
    at = np.flatnonzero(document[2:] == document[:-2])
    count, _ = _occurrences(_own(range_hash(sums, at, at + 3), document[at]))
    again = at[count > 1]
    for k in range(3):
        inside[again + k] = True
    return inside


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that holds a word."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    held = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` for every text of a column; null counts as empty and gives zeros.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text,
    ``n_repeat_words`` the words in 3-word windows that occur at least twice in it.
    """
    words = find_words(column)
    data, offsets, texts = words.data, words.offsets, len(column)
    hashes, document = words.hashes(), words.document()
    character = (data & 0xC0) != 0x80                            # first byte of each code point
    characters = np.concatenate([[0], np.cumsum(character)])
    lengths = characters[words.end] - characters[words.start]
    by_word = lambda weights: np.bincount(document, weights=weights, minlength=texts).astype(np.int64)
    starts, ends, line_of = _lines(words)
    first_line = _occurrences(_own(range_hash(running_hash(BYTE_VALUES[data]), starts, ends), line_of))[1]
    return {
        "n_words": words.counts, "word_chars": by_word(lengths), "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_of[~first_line], minlength=texts),
        "n_repeat_words": by_word(_repeated_words(words, hashes, document)),
        "n_lines": np.bincount(line_of, minlength=texts),
        "n_distinct_words": by_word(_occurrences(_own(hashes, document))[1]),
        "n_upper": _per_text(_UPPER[data], offsets), "n_digits": _per_text(_DIGIT[data], offsets),
        "n_letters": _per_text(_LETTER[data] & character, offsets),
        "n_sentence_ends": _per_text(_SENTENCE_END[data], offsets), "n_long_words": by_word(lengths > 20),
        "n_bytes": np.diff(offsets),
    }
