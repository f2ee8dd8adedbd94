"""Statistics of texts or of single lines, computed for many at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreboard.llm.text import Words, split_words, utf8_bytes

LETTER, UPPER, DIGIT, STOP, MARK, SYMBOL, SPACE, REST = range(8)
SYMBOLS = "#*$%&|<>"


def _byte_class(b: int) -> int:
    c = chr(b)
    if 128 <= b < 192:
        return REST  # continues a character
    if b > 127 or c.islower():
        return LETTER
    if c.isupper():
        return UPPER
    if c.isdigit():
        return DIGIT
    if c in " \t\n\v\f\r":
        return SPACE
    return SYMBOL if c in SYMBOLS else STOP if c in ".,;:?'\"()-" else MARK


BYTE_CLASS = np.array([_byte_class(b) for b in range(256)], np.int64)

#: Columns of the matrix that ``Statistics.features`` gives.
FEATURES = ("log_words", "word_length", "upper", "digit", "stop", "mark", "symbol", "distinct", "doubled")


class Statistics(NamedTuple):
    characters: np.ndarray
    words: Words
    features: np.ndarray

    @property
    def word_characters(self) -> np.ndarray:
        """Code points outside white space."""
        return self.characters[:, :SPACE].sum(1)


def measure(texts: pa.Array) -> Statistics:
    """Characters by class, words, and a row of features for each text; a null text is empty."""
    data, offsets = utf8_bytes(texts)
    n = len(texts)
    row = np.repeat(np.arange(n, dtype=np.int64) * 8, np.diff(offsets))
    characters = np.bincount(row + BYTE_CLASS[data], minlength=n * 8).reshape(n, 8)
    words = split_words(texts, lower=False)
    count = np.diff(words.offsets)
    row = words.row_of_each()
    distinct = np.bincount(np.unique(row * max(1, len(words.vocabulary)) + words.ids) // max(1, len(words.vocabulary)), minlength=n)
    doubled = np.bincount(row[1:][(words.ids[1:] == words.ids[:-1]) & (row[1:] == row[:-1])], minlength=n)
    inked = np.maximum(characters[:, :SPACE].sum(1), 1)
    some = np.maximum(count, 1)
    shares = [characters[:, k] / inked for k in (UPPER, DIGIT, STOP, MARK, SYMBOL)]
    features = np.column_stack([np.log1p(count), characters[:, :SPACE].sum(1) / some, *shares, distinct / some, doubled / some])
    return Statistics(characters, words, features)


def joint_codes(*parts: tuple[np.ndarray, int]) -> np.ndarray:
    """One number for each combination of values; each part comes with a bound above its values."""
    code, bound = np.zeros(len(parts[0][0]), np.int64), 1
    for values, size in parts:
        if bound * size >= 1 << 62:
            distinct, code = np.unique(code, return_inverse=True)
            bound = len(distinct)
        code, bound = code * size + values, bound * size
    return code


def repeated_words(words: Words) -> np.ndarray:
    """For each text, its words that stand in a three-word window found twice or more in the text."""
    row, ids, size = words.row_of_each(), words.ids, max(1, len(words.vocabulary))
    n = len(words.offsets) - 1
    if len(ids) < 3:
        return np.zeros(n, np.int64)
    start = np.flatnonzero(row[:-2] == row[2:])
    code = joint_codes((row[start], n), (ids[start], size), (ids[start + 1], size), (ids[start + 2], size))
    _, which, times = np.unique(code, return_inverse=True, return_counts=True)
    marked = np.zeros(len(ids), bool)
    again = start[times[which] > 1]
    for shift in range(3):
        marked[again + shift] = True
    return np.bincount(row[marked], minlength=n)


class Lines(NamedTuple):
    """The lines with a word: the text each is from, its statistics, and whether it repeats an earlier one."""

    row: np.ndarray
    words: np.ndarray
    features: np.ndarray
    repeats: np.ndarray


def measure_lines(texts: pa.Array) -> Lines:
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    row = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    lines = parts.flatten()
    found = measure(lines)
    count = np.diff(found.words.offsets)
    coded = lines.dictionary_encode()
    code = joint_codes((row, len(texts)), (coded.indices.to_numpy().astype(np.int64), max(1, len(coded.dictionary))))
    repeats = np.ones(len(row), bool)
    repeats[np.unique(code, return_index=True)[1]] = False
    full = count > 0
    return Lines(row[full], count[full], np.column_stack([found.features, repeats])[full], repeats[full])
