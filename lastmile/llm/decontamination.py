"""Benchmark passages inside training texts, found by spaced-seed hashing.

A spaced seed is a mask over nine consecutive words that looks at six of them, so a changed word under a hole does not hide a copy. The
masked hashes of the benchmark are a table, and those of the training texts are joined with it. A Bloom filter of the
benchmark's hashes, bounded in size, keeps nearly all others out of the shuffle. Around each joined hit the two word sequences are
laid side by side, and an overlap counts when at least `LEAST_EQUAL` of some `LEAST_WORDS` aligned words are equal. The three masks together hit
every such overlap. Letter case of A-Z is ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.staging import staged
from lastmile.llm.words import mix, text_blocks

# Word positions that each mask compares; all other positions may differ.
MASKS = ((0, 1, 3, 5, 7, 8), (0, 1, 3, 4, 7, 8), (0, 3, 4, 5, 6, 8))
SPAN = 9
LEAST_WORDS, LEAST_EQUAL = 13, 11

# Places of the filter, 8 MB of bits, and how many each hash takes. A fuller filter lets more hashes through and changes no result.
FILTER_PLACES, PLACES_PER_SEED = 1 << 26, 3
_SHIFTS = (0, 19, 38)
# The items that one text meets are compared in so many parts, each with the text once.
ITEM_PARTS = 16

_SEEDS = "array<struct<seed:bigint,word:int>>"
_OVERLAPS = "array<struct<item_id:bigint,first_word:int,n_words:int,n_equal:int>>"


def _seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The masked hash of every nine-word window, each starting at one word."""
    count = max(len(words) - SPAN + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for place in mask:
        total = (total + words[place : place + count]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(total)


def _seeds(text: Column, wanted=None) -> Column:
    """Masked hash and first word of every window of a text, or only those that a broadcast filter may hold."""

    @F.arrow_udf(_SEEDS)
    def seeds(texts: pa.Array) -> pa.Array:
        found, words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for block in text_blocks(texts, fold_case=True):
            rows, ends = block.word_rows, block.word_bounds[1:]
            of_block = []
            for number, mask in enumerate(MASKS):
                hashes = _seed_hashes(block.word_hashes, mask) ^ np.uint64(number)
                at = np.flatnonzero(np.arange(len(hashes)) + SPAN <= ends[rows[: len(hashes)]])
                if wanted is not None:
                    for shift in _SHIFTS:
                        place = (hashes[at] >> np.uint64(shift)) & np.uint64(FILTER_PLACES - 1)
                        at = at[(wanted.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                of_block.append((hashes[at], at))
            hashes, at = (np.concatenate(parts) for parts in zip(*of_block))
            order = np.argsort(at, kind="stable")
            hashes, at = hashes[order], at[order]
            found.append(hashes)
            words.append(at - block.word_bounds[rows[at]])
            counts.append(np.bincount(rows[at], minlength=block.n_rows))
        pairs = [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(words).astype(np.int32))]
        bounds = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(pairs, names=["seed", "word"]))

    return seeds.asNondeterministic()(text)


def _filter(seeds: DataFrame) -> np.ndarray:
    """The bits, as bytes, of all places that these seeds take. Only bits reach the driver, FILTER_PLACES of them at most."""
    places = F.array(*[F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(FILTER_PLACES - 1)) + 1 for shift in _SHIFTS])
    places = seeds.select(F.explode(places).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    held = np.zeros((FILTER_PLACES >> 15, 1 << 12), dtype=np.uint8)
    for row in parts.collect():
        held[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return held.ravel()


def aligned_overlaps(text: np.ndarray, item: np.ndarray, shifts: list[int]) -> list[tuple[int, int, int]]:
    """(first word, words, equal words) of every stretch where an item lies in a text at one of these shifts, by word hashes.

    Stretches that share words of the text, as a repeated phrase gives at several shifts, count as one: the one with most equal words.
    """
    found = []
    for shift in shifts:
        first, last = max(0, -shift), min(len(item), len(text) - shift)
        if last - first < LEAST_WORDS:
            continue
        same = item[first:last] == text[first + shift : last + shift]
        equal = np.concatenate([[0], np.cumsum(same)])
        good = np.flatnonzero(equal[LEAST_WORDS:] - equal[:-LEAST_WORDS] >= LEAST_EQUAL)
        for run in np.split(good, np.flatnonzero(np.diff(good) > LEAST_WORDS) + 1) if len(good) else []:
            inside = np.flatnonzero(same[run[0] : run[-1] + LEAST_WORDS]) + int(run[0])
            start, end = int(inside[0]), int(inside[-1]) + 1
            found.append((int(equal[end] - equal[start]), int(first + shift + start), end - start))
    kept: list[tuple[int, int, int]] = []
    for equal_words, start, words in sorted(found, key=lambda x: (-x[0], x[1], x[2])):
        if all(start >= other + length or other >= start + words for other, length, _ in kept):
            kept.append((start, words, equal_words))
    return sorted(kept)


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    return [part for block in text_blocks(texts, fold_case=True) for part in np.split(block.word_hashes, block.word_bounds[1:-1])]


def _verified(text: Column, items: Column) -> Column:
    """The overlaps of a text with the items that it met, from both word sequences."""
    kind = pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())])

    @F.arrow_udf(_OVERLAPS)
    def verified(texts: pa.Array, items: pa.Array) -> pa.Array:
        lists = []
        for row in range(len(texts)):
            words = _word_hashes(texts.slice(row, 1))[0]
            met = items[row].as_py()
            hashes = _word_hashes(pa.array([item["text"] for item in met], pa.string()))
            overlaps = [(item["item_id"], *overlap) for item, own in zip(met, hashes) for overlap in aligned_overlaps(words, own, item["shifts"])]
            lists.append([dict(zip(kind.names, overlap)) for overlap in overlaps])
        return pa.array(lists, type=pa.list_(kind))

    return verified.asNondeterministic()(text, items)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, first_word, n_words, n_equal) for every place where a document holds a benchmark item.

    documents has doc_id and text, benchmark has item_id and text; other columns are ignored. text_hash is xxhash64(text), for rows
    without a doc_id of their own. Null texts overlap with nothing, and neither do benchmark texts of fewer than 13 words, which are
    too short to be evidence. Repeated rows on either side are reported once per row.
    """
    items = staged(benchmark.where("text IS NOT NULL").select("item_id", "text", F.monotonically_increasing_id().alias("item")), "benchmark")
    item_seeds = staged(items.select("item", F.inline(_seeds(F.col("text")))), "benchmark-seeds")
    wanted = documents.sparkSession.sparkContext.broadcast(_filter(item_seeds))
    likely = documents.where("text IS NOT NULL").select("doc_id", "text", _seeds(F.col("text"), wanted).alias("seeds"))
    likely = staged(likely.where(F.size("seeds") > 0).withColumn("row", F.monotonically_increasing_id()), "likely-texts")

    hits = likely.select("row", F.inline("seeds")).join(item_seeds.select("item", "seed", F.col("word").alias("item_word")), "seed")
    met = hits.groupBy("row", "item").agg(F.collect_set(F.col("word") - F.col("item_word")).alias("shifts"))
    part = F.pmod("item", F.lit(ITEM_PARTS)).alias("part")
    met = met.join(items, "item").groupBy("row", part).agg(F.collect_list(F.struct("item_id", "text", "shifts")).alias("items"))
    overlaps = likely.select("row", "doc_id", "text").join(met, "row").select("doc_id", F.xxhash64("text").alias("text_hash"), _verified(F.col("text"), F.col("items")).alias("o"))
    return overlaps.select("doc_id", "text_hash", F.inline("o"))
