"""Counts and shares that describe the writing of a text, for quality scoring.

`text_statistics` is an Arrow function column: one vectorised pass over each
whole text gives a struct of the numbers in `COUNTS`; `shares` turns them into
the length-independent ratios that the quality models read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.llm.words import repeats_within, sum_within, text_blocks

# n_repeat_words counts the words inside a five-word window that occurs twice or more in the text.
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars",
    "n_upper", "n_lower", "n_digits", "n_punctuation", "n_distinct_words", "n_adjacent_repeats", "n_short_words",
]

WINDOW_WORDS = 5


def _byte_class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(characters.encode())] = 1
    return table


_SYMBOLS = _byte_class("#*$%&|<>")
_UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _byte_class("abcdefghijklmnopqrstuvwxyz")
_DIGITS = _byte_class("0123456789")
_PUNCTUATION = _byte_class(".,;:!?")
# Every byte but the second and later ones of a character begins a code point.
_CHARACTERS = (np.arange(256) & 0xC0 != 0x80).astype(np.int64)


def _count_block(block) -> np.ndarray:
    n, words, bounds, rows = block.n_rows, block.word_hashes, block.word_bounds, block.word_rows
    n_words = np.diff(bounds)
    characters = np.concatenate([[0], np.cumsum(_CHARACTERS[block.data])])
    per_word = characters[block.word_ends] - characters[block.word_starts]

    starts, ends, line_bounds = block.line_spans
    line_rows = np.repeat(np.arange(n), np.diff(line_bounds))
    has_word = np.searchsorted(block.word_starts, ends) > np.searchsorted(block.word_starts, starts)
    _, surplus_line = repeats_within(block.hash_spans(starts, ends)[has_word], line_rows[has_word])

    windows = block.windows(WINDOW_WORDS)
    full = (n_words >= WINDOW_WORDS)[windows.rows]
    repeated, _ = repeats_within(windows.hashes, windows.rows)
    from_word = windows.first_word[repeated & full]
    cover = np.zeros(len(words) + WINDOW_WORDS + 1, dtype=np.int64)
    np.add.at(cover, from_word, 1)
    np.add.at(cover, from_word + WINDOW_WORDS, -1)
    covered = (np.cumsum(cover)[: len(words)] > 0).astype(np.int64)

    _, surplus_word = repeats_within(words, rows)
    adjacent = np.zeros(len(words), dtype=np.int64)
    adjacent[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])

    def in_text(table: np.ndarray) -> np.ndarray:
        return sum_within(table[block.data], block.row_starts)

    return np.stack([
        n_words,
        sum_within(per_word, bounds),
        in_text(_SYMBOLS),
        np.bincount(line_rows[has_word][surplus_line], minlength=n),
        sum_within(covered, bounds),
        np.diff(line_bounds),
        in_text(_CHARACTERS),
        in_text(_UPPER),
        in_text(_LOWER),
        in_text(_DIGITS),
        in_text(_PUNCTUATION),
        n_words - np.bincount(rows[surplus_word], minlength=n),
        sum_within(adjacent, bounds),
        sum_within((per_word <= 2).astype(np.int64), bounds),
    ])


def count_texts(texts: pa.Array) -> pa.Array:
    """The COUNTS of every text as a struct array; a null counts as an empty text."""
    blocks = [_count_block(block) for block in text_blocks(texts)]
    table = np.concatenate(blocks, axis=1) if blocks else np.zeros((len(COUNTS), 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(row, type=pa.int64()) for row in table], names=COUNTS)


def text_statistics(text: Column) -> Column:
    """A struct column of COUNTS over the whole text. Null and empty texts give zeros and one line."""
    schema = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"

    @F.arrow_udf(schema)
    def counted(texts: pa.Array) -> pa.Array:
        return count_texts(texts)

    # Marked so that the planner evaluates it once, not again in every expression that reads a field.
    return counted.asNondeterministic()(text)


def shares(counts: Column) -> dict[str, Column]:
    """Length-independent features by name, all of them built-in expressions over a COUNTS struct."""

    def per(part: str, whole: str) -> Column:
        return F.coalesce(counts[part] / F.nullif(counts[whole], F.lit(0)), F.lit(0.0)).cast("double")

    return {
        "n_words": counts["n_words"].cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbol_share": per("n_symbols", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "upper_share": per("n_upper", "n_chars"),
        "digit_share": per("n_digits", "n_chars"),
        "punctuation_share": per("n_punctuation", "n_words"),
        "distinct_word_share": per("n_distinct_words", "n_words"),
        "adjacent_repeat_share": per("n_adjacent_repeats", "n_words"),
        "short_word_share": per("n_short_words", "n_words"),
    }
