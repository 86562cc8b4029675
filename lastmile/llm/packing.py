"""Packing of documents into training sequences of several permitted lengths.

Texts longer than the largest permitted length are cut into full sequences and a rest. Pieces are then placed, largest
first, into the open sequence that they fill best. When none has room, a new one is opened at the permitted length with the
least expected cost per token: its overhead plus the padding it is likely to keep, given the pieces still to come. In
the end each sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.runs import whole_runs

CAPACITIES = (1024, 2048, 4096, 8192)
# Cost of one more sequence, in tokens of padding.
SEQUENCE_COST = 16
GROUP_PIECES = 50_000

_PLACED = "doc_id bigint, start bigint, length bigint, sequence_id string, capacity bigint, offset bigint, used bigint"


def opening_capacity(piece: int, left: int, smallest: int, capacities: tuple[int, ...], sequence_cost: int) -> int:
    """The permitted length with the least overhead and likely padding per token for a new sequence.

    `left` is the total length of the pieces still to come and `smallest` the shortest of them; room that they
    cannot fill is padding.
    """

    def cost(capacity: int) -> tuple[float, int]:
        room = capacity - piece
        filled = min(room, left) if smallest <= room else 0
        shrunk = min(c for c in capacities if c >= piece + filled)
        return (sequence_cost + shrunk - piece - filled) / (piece + filled), -capacity

    return min((c for c in capacities if c >= piece), key=cost)


def best_fit(lengths: list[int], capacities: tuple[int, ...], sequence_cost: int = SEQUENCE_COST) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of every piece, given in descending order, and the final capacity of every sequence."""
    sequence, offset, used = [], [], []
    room: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
    left = sum(lengths)
    for length in lengths:
        left -= length
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen = opening_capacity(length, left, lengths[-1], capacities, sequence_cost), len(used)
            used.append(0)
        sequence.append(chosen)
        offset.append(used[chosen])
        used[chosen] += length
        if free > length:
            insort(room, (free - length, chosen))
    return sequence, offset, [capacities[bisect_left(capacities, total)] for total in used]


def _pack_groups(capacities: tuple[int, ...], sequence_cost: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, "packing_group"):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(start, end - start)
                lengths = part["length"].to_pylist()
                sequence, offset, final = best_fit(lengths, capacities, sequence_cost)
                used = np.bincount(sequence, weights=lengths).astype(np.int64)
                group = part["packing_group"][0].as_py()
                columns = [
                    part["doc_id"], part["start"], part["length"], pa.array([f"{group}-{x}" for x in sequence]),
                    pa.array(np.array(final, np.int64)[sequence]), pa.array(offset, pa.int64()), pa.array(used[sequence]),
                ]
                names = ["doc_id", "start", "length", "sequence_id", "capacity", "offset", "used"]
                yield from pa.table([pa.chunked_array(c) if isinstance(c, pa.Array) else c for c in columns], names=names).combine_chunks().to_batches()

    return pack


def pack_documents(
    documents: DataFrame,
    length: Column,
    capacities: tuple[int, ...] = CAPACITIES,
    sequence_cost: int = SEQUENCE_COST,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece: doc_id, its `start` and `length` in the document, its sequence, and its `offset` there.

    `length` counts a document's tokens; null and 0 give no row. `capacity` is the sequence's permitted length and `used` its filled part. Every
    token of every row, repeated rows included, is placed exactly once. Pieces are packed in groups of about `group_pieces`, dealt by
    hash, so that groups are alike at any table size and cost at most a few part-filled sequences each.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    sized = documents.select("doc_id", length.cast("bigint").alias("tokens")).where("tokens > 0")
    pieces = sized.select(
        "doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(largest).cast("bigint"))).alias("start")
    ).select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(largest)).cast("bigint").alias("length"))
    total = sized.agg(F.sum(F.ceil(F.col("tokens") / largest))).first()[0] or 0
    groups = max(1, round(int(total) / group_pieces))
    # Repeated rows of one id are dealt apart by their length and place too; equal pieces may share a group.
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    in_order = dealt.repartition(groups, "packing_group").sortWithinPartitions("packing_group", F.desc("length"), "doc_id", "start")
    return in_order.mapInArrow(_pack_groups(capacities, sequence_cost), _PLACED)
