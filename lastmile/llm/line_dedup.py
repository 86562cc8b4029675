"""Removal of passages that repeat an earlier document.

A passage is any run of `PASSAGE_WORDS` words or more, wherever its lines begin and end. Every window of that many words has a
seed: the least hash among its shorter runs of words. Equal windows have equal seeds, and neighbouring windows mostly share
theirs, so a text is a few stretches of windows. Where all stretches of a seed are equal they are compared as a whole, otherwise window by
window; those whose seed occurs once are left out. Whatever has its first occurrence in the corpus, in order of doc_id and
word, elsewhere is deleted. Overlapping windows make up longer passages, and every deleted word still stands at an earlier place.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.staging import staged
from lastmile.llm.words import TextBlock, repeats_within, text_blocks

PASSAGE_WORDS = 50
# Bits of a seed filter: 16 for each seed while that fits. A fuller filter has more windows compared and changes no result.
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 28

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lists(values: pa.Array, counts: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def _signed(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))


def _stretches(block: TextBlock, passage_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and seed of every window that lies in one text, and where each stretch of windows with one seed begins."""
    seed_words = (passage_words + 1) // 2
    starts = np.arange(max(len(block.word_hashes) - seed_words + 1, 0))
    least, width, span = block.hash_words(starts, starts + seed_words), 1, passage_words - seed_words + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    rows = block.word_rows
    first = np.flatnonzero(rows[: len(least)] == rows[passage_words - 1 :][: len(least)])
    seed, rows = least[first], rows[first]
    fresh = np.ones(len(seed), dtype=bool)
    fresh[1:] = (seed[1:] != seed[:-1]) | (rows[1:] != rows[:-1])
    return first, seed, np.flatnonzero(fresh)


def passage_seeds(text: Column, passage_words: int = PASSAGE_WORDS) -> Column:
    """Seed and content of all stretches of a text. One that repeats a window within itself counts as two different ones."""

    @F.arrow_udf("array<struct<seed:bigint,content:bigint>>")
    def seeds(texts: pa.Array) -> pa.Array:
        found, contents, counts = [], [], []
        for block in text_blocks(texts):
            first, seed, begins = _stretches(block, passage_words)
            lengths = np.diff(np.append(begins, len(first)))
            content = block.hash_words(first[begins], first[begins] + lengths + passage_words - 1)
            number = np.repeat(np.arange(len(begins)), lengths)
            repeated = repeats_within(block.hash_words(first, first + passage_words), number.astype(np.uint64))[1]
            inside = np.unique(number[repeated])
            order = np.argsort(np.concatenate([np.arange(len(begins)), inside]), kind="stable")
            found.append(np.concatenate([seed[begins], seed[begins][inside]])[order])
            contents.append(np.concatenate([content, ~content[inside]])[order])
            rows = block.word_rows[first[begins]]
            counts.append(np.bincount(np.concatenate([rows, rows[inside]]), minlength=block.n_rows))
        return _lists(pa.StructArray.from_arrays([_signed(found), _signed(contents)], names=["seed", "content"]), counts)

    return seeds.asNondeterministic()(text)


def _seed_filters(seeds: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits, as bytes, of all seeds that occur more than once, and of those whose stretches differ."""
    counted = seeds.groupBy("seed").agg(F.count("*").alias("count"), (F.min("content") != F.max("content")).alias("differ"))
    repeated = staged(counted.where("count > 1").select("seed", "differ"), "seeds")
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (16 * repeated.count()).bit_length()))
    place = F.col("seed").bitwiseAND(F.lit(bits - 1)) + 1
    filters = []
    for chosen in (repeated, repeated.where("differ")):
        parts = chosen.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        held = np.zeros((bits // LEAST_BITS, LEAST_BITS // 8), dtype=np.uint8)
        for row in parts.collect():
            held[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
        filters.append(held.ravel())
    return filters[0], filters[1]


def _holds(filled: np.ndarray, seed: np.ndarray) -> np.ndarray:
    bit = seed & np.uint64(8 * len(filled) - 1)
    return (filled[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _candidates(text: Column, filters, passage_words: int) -> Column:
    """Stretches and windows that may occur elsewhere: the hash of their words, and the first word's number * 2**32 + number of words."""

    @F.arrow_udf("struct<spans:array<bigint>,contents:array<bigint>>")
    def candidates(texts: pa.Array) -> pa.Array:
        repeated, differ = filters.value
        spans, contents, counts = [], [], []
        for block in text_blocks(texts):
            first, seed, begins = _stretches(block, passage_words)
            lengths = np.diff(np.append(begins, len(first)))
            single = _holds(differ, seed[begins])
            whole = _holds(repeated, seed[begins]) & ~single
            # Every window of a stretch that is compared singly, and the first one of a stretch compared as a whole.
            taken = np.repeat(single, lengths)
            taken[begins[whole]] = True
            words = np.full(len(first), passage_words)
            words[begins[whole]] += lengths[whole] - 1
            start, words = first[taken], words[taken]
            rows = block.word_rows[start]
            spans.append((((start - block.word_bounds[rows]) << 32) + words).astype(np.uint64))
            contents.append(block.hash_words(start, start + words))
            counts.append(np.bincount(rows, minlength=block.n_rows))
        return pa.StructArray.from_arrays([_lists(_signed(spans), counts), _lists(_signed(contents), counts)], names=["spans", "contents"])

    return candidates.asNondeterministic()(text)


def _later_repeats(spans: Column, contents: Column, first: Column) -> Column:
    """The spans of a text that repeat an earlier one. `first` are those whose content stands here for the first time.

    A run that repeats itself word after word overlaps its own first occurrence. Only what lies behind that one goes.
    """

    @F.arrow_udf("array<bigint>")
    def repeats(spans: pa.Array, contents: pa.Array, first: pa.Array) -> pa.Array:
        lists = []
        for own, content, kept in zip(spans, contents, first):
            own, content = own.values.to_numpy(), content.values.to_numpy()
            _, at, number = np.unique(content[np.argsort(own)], return_index=True, return_inverse=True)
            own = np.sort(own)
            earliest = own[at][number]
            here = np.isin(earliest, kept.values.to_numpy() if kept.is_valid else [])
            behind = (own >> 32) >= (earliest >> 32) + (earliest & 0xFFFFFFFF)
            lists.append(own[~here | behind])
        return pa.array(lists, pa.list_(pa.int64()))

    return repeats.asNondeterministic()(spans, contents, first)


def without_passages(text: str, spans: list[int]) -> tuple[str, int]:
    """The text without these spans of words, and how many lines lost words. Lines that lose all their words go."""
    gone, end = set(), 0
    for span in sorted(spans):
        start, words = span >> 32, span & 0xFFFFFFFF
        gone.update(range(max(start, end), start + words))
        end = max(end, start + words)
    kept, changed, seen = [], 0, 0
    for line in text.split("\n"):
        begins = [word.start() for word in _WORD.finditer(line)]
        stays = [seen + k not in gone for k in range(len(begins))]
        seen += len(begins)
        if all(stays):
            kept.append(line)
            continue
        changed += 1
        if any(stays):
            pieces = [line[a:b] for a, b, stay in zip(begins, [*begins[1:], len(line)], stays) if stay]
            left = line[: begins[0]] + "".join(pieces)
            kept.append(left if stays[-1] else left.rstrip(" \t\v\f\r"))
    return "\n".join(kept), changed


def remove_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """documents with their repeated passages deleted from `text`, plus `deleted_lines`, the number of lines that lost words.

    Needs doc_id and text; all other columns pass through. A passage is a run of at least `passage_words` words that an earlier
    document, or an earlier part of the same one, already holds; the white space between its words may differ. Shorter repeats, null
    and empty texts stay as they are, and so does the first run of a passage that goes on repeating itself. A text that is all repeats becomes empty. A column
    named deleted_lines is replaced. Rows equal in doc_id and text count
    as one document and get the same result; rows without a doc_id come first.
    """
    identity = F.xxhash64("doc_id", "text")
    texts = documents.where("text IS NOT NULL")
    seeds = texts.select(F.inline(passage_seeds(F.col("text"), passage_words)))
    filters = documents.sparkSession.sparkContext.broadcast(_seed_filters(seeds))
    found = texts.select("doc_id", identity.alias("version"), _candidates(F.col("text"), filters, passage_words).alias("c")).select("doc_id", "version", "c.*")
    found = staged(found.where(F.size("spans") > 0), "candidates")
    # All but the first occurrence of each content goes.
    each = found.select("doc_id", "version", F.inline(F.arrays_zip("spans", "contents")))
    first = each.groupBy("contents").agg(F.min(F.struct("doc_id", "version", "spans")).alias("first"))
    first = first.groupBy(F.col("first.version").alias("version")).agg(F.collect_list("first.spans").alias("kept"))
    own = found.groupBy("version").agg(F.first(F.struct("spans", "contents")).alias("own")).join(first, "version", "left")
    repeats = _later_repeats(F.col("own.spans"), F.col("own.contents"), F.col("kept"))
    deleted = own.select("version", repeats.alias("deleted")).where(F.size("deleted") > 0)

    @F.arrow_udf("struct<text:string,lines:int>")
    def shortened(text: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(text.to_pylist(), spans.to_pylist())
        left = [(value, 0) if not gone else without_passages(value, gone) for value, gone in pairs]
        return pa.StructArray.from_arrays(
            [pa.array([value for value, _ in left], pa.string()), pa.array([lines for _, lines in left], pa.int32())], names=["text", "lines"]
        )

    # All columns travel as one struct, so that none of them can clash with a name used here.
    rows = documents.select(F.struct(*documents.columns).alias("row"), identity.alias("version")).join(deleted, "version", "left")
    changed = F.when(F.col("deleted").isNotNull(), F.col("row.text"))
    rows = rows.select("row", shortened.asNondeterministic()(changed, F.col("deleted")).alias("shorter"))
    columns = [F.coalesce("shorter.text", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "deleted_lines"]
    return rows.select(*columns, F.coalesce("shorter.lines", F.lit(0)).alias("deleted_lines"))
