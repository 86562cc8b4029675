"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes its set of five-word shingles and a signature of `MINIMA` minima. Only the
   low `BITS` bits of each minimum are kept, packed into a few integers, beside one hash per
   band of minima. Texts with the same set are one class from here on.
2. Classes that share a band are candidates. Within a band's bucket similarity is
   estimated by counting equal bit groups and correcting for those that agree by chance. A bucket passes on
   a spanning forest of its likely links, not its pairs.
3. The forests' components are small clusters of likely relatives. Inside a cluster, in blocks, full sets are
   compared exactly, and links with at least the wanted similarity are joined into components.

A pair at similarity 0.75 shares a band with probability 0.9999. Buckets and clusters of any size are
compared in blocks over many tasks; none is capped, sampled or skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.components import connected_components
from lastmile.llm.runs import whole_runs
from lastmile.llm.staging import staged
from lastmile.llm.words import mix, sorted_sets, sum_within, text_blocks
from lastmile.operators.skew import fits_broadcast

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_MINIMA = 24, 4
MINIMA = BANDS * BAND_MINIMA
BITS = 4
# Pairs estimated at or above this stay candidates: more than four standard errors below 0.75.
CANDIDATE_FLOOR = 0.55
BUCKET_BLOCK = 4096
CLUSTER_BLOCK = 2048

_PER_INTEGER = 64 // BITS
_GROUP_LOW_BITS = np.uint64(sum(1 << (BITS * k) for k in range(_PER_INTEGER)))
_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FLIPS = (_SEEDS[:MINIMA] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_SEEDS[MINIMA:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

_SIGNATURE = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>,bits:binary>"


def _sign(texts: pa.Array) -> pa.Array:
    sizes, set_a, set_b, bands, bits = [], [], [], [], []
    for block in text_blocks(texts, fold_case=True):
        values, bounds = sorted_sets(block.windows(SHINGLE_WORDS))
        size = np.diff(bounds)
        sizes.append(size)
        set_a.append(sum_within(mix(values), bounds))
        set_b.append(sum_within(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), bounds))
        starts = bounds[:-1][size > 0]
        if not len(starts):
            continue
        short = (values >> np.uint64(32)).astype(np.uint32)
        minima = np.stack([np.minimum.reduceat((short ^ flip) * factor, starts) for flip, factor in zip(_FLIPS, _FACTORS)], axis=1)
        band = np.zeros((len(starts), BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(BAND_MINIMA):
            band = mix(band ^ (minima[:, k::BAND_MINIMA].astype(np.uint64) << np.uint64(8 * k)))
        bands.append(band)
        low = (minima ^ (minima >> np.uint32(15))).astype(np.uint64) & np.uint64((1 << BITS) - 1)
        shifts = (BITS * np.arange(_PER_INTEGER)).astype(np.uint64)
        bits.append((low.reshape(len(starts), -1, _PER_INTEGER) << shifts).sum(axis=2, dtype=np.uint64))
    size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    filled = size > 0
    offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    joined = np.concatenate(bands).ravel().view(np.int64) if bands else np.zeros(0, np.int64)
    packed = iter(row.tobytes() for part in bits for row in part)
    return pa.StructArray.from_arrays(
        [
            pa.array(size.astype(np.int64)),
            pa.array(np.concatenate(set_a).view(np.int64) if set_a else size),
            pa.array(np.concatenate(set_b).view(np.int64) if set_b else size),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(joined)),
            pa.array([next(packed) if x else b"" for x in filled], type=pa.binary()),
        ],
        names=["n_shingles", "set_a", "set_b", "bands", "bits"],
    )


def signature(text: Column) -> Column:
    """Size and identity of a text's shingle set, its band hashes and its packed low bits."""

    @F.arrow_udf(_SIGNATURE)
    def signed(texts: pa.Array) -> pa.Array:
        return _sign(texts)

    return signed.asNondeterministic()(text)


def estimated_similarity(bits: np.ndarray, i: int) -> np.ndarray:
    """Similarity of member i to all members: the share of equal bit groups less those equal by chance."""
    differ = bits ^ bits[i]
    for k in range(1, BITS):
        differ |= (bits ^ bits[i]) >> np.uint64(k)
    equal = 1 - np.bitwise_count(differ & _GROUP_LOW_BITS).sum(axis=1) / MINIMA
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def component_roots(size: int, alike: Callable[[int], np.ndarray]) -> np.ndarray:
    """The least member of each member's component, where alike(i) marks those linked to i.

    All that resemble the first member form one component, so pairs among them need no look: only the others
    are compared with everyone.
    """
    roots = np.arange(size)
    near = alike(0)
    roots[near] = 0
    for i in np.flatnonzero(~near).tolist():
        if i == 0:
            continue
        linked = np.unique(np.append(roots[alike(i)], roots[i]))
        if len(linked) > 1:
            roots[np.isin(roots, linked)] = linked[0]
    return roots


def _links(nodes: list[np.ndarray], roots: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), type=pa.int64()) for x in (nodes, roots)], names=["a", "b"]
    )


def _likely_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_runs(batches, "bucket"):
        nodes = table["node"].to_numpy()
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), dtype=np.uint64).reshape(len(nodes), -1)
        found, roots = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own, part = nodes[start:end], bits[start:end]
            root = component_roots(end - start, lambda i: estimated_similarity(part, i) >= CANDIDATE_FLOOR)
            moved = root != np.arange(end - start)
            found.append(own[moved])
            roots.append(own[root[moved]])
        yield _links(found, roots)


def _exact_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_runs(batches, "cluster"):
        nodes = table["node"].to_numpy()
        sets = []
        for chunk in table["text"].chunks:
            for block in text_blocks(chunk, fold_case=True):
                values, at = sorted_sets(block.windows(SHINGLE_WORDS))
                sets += np.split(values, at[1:-1])
        found, roots = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            order = np.array(sorted(range(start, end), key=lambda k: len(sets[k])))
            own = nodes[order]
            root = component_roots(len(own), _same_set_test([sets[k] for k in order]))
            moved = root != np.arange(len(own))
            found.append(own[moved])
            roots.append(own[root[moved]])
        yield _links(found, roots)


def _same_set_test(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """alike(i) for sets sorted by size, exact; only sets of a fitting size are looked at."""
    size = np.array([len(x) for x in sets])
    words, ids = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(size)])

    def alike(i: int) -> np.ndarray:
        result = np.zeros(len(sets), dtype=bool)
        low = int(np.searchsorted(100 * size, SIMILARITY_PERCENT * size[i], side="left"))
        high = int(np.searchsorted(SIMILARITY_PERCENT * size, 100 * size[i], side="right"))
        if size[i] == 0 or low >= high:
            return result
        present = np.zeros(len(words), dtype=np.int32)
        present[ids[at[i] : at[i + 1]]] = 1
        shared = np.add.reduceat(present[ids[at[low] : at[high]]], at[low:high] - at[low])
        result[low:high] = 100 * shared >= SIMILARITY_PERCENT * (size[i] + size[low:high] - shared)
        return result

    return alike


def _in_blocks(rows: DataFrame, group: str, members: Column, block: int) -> DataFrame:
    """Rename each row's group so that groups over `block` members are met block by block, every two blocks once."""
    blocks = F.ceil(members / block)
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks)
    spread = rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    key = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return spread.withColumn(group, F.when(blocks > 1, key).otherwise(F.col(group))).drop("_own", "_other")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of documents (doc_id, text, ...).

    Texts link when 100 * shared shingles >= 75 * all their shingles. component_id is the least doc_id reachable
    over links and `kept` marks that document. Texts with fewer than five words are one shingle;
    null texts and texts without words have none and link with nothing. Equal rows get equal results. A row
    without doc_id joins the component of its text and is kept only if nothing with an id is in it.
    """
    signed = staged(documents.select("doc_id", signature(F.col("text")).alias("s")).select("doc_id", "s.*"), "signatures")
    identity = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*identity)
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    in_bands = classes.select("node", "bits", F.explode("bands").alias("bucket"))
    # Counted by a plain aggregate: a bucket of any size is dealt into blocks before its members meet. There are fewer buckets
    # over BUCKET_BLOCK members than bands * documents / BUCKET_BLOCK.
    crowded = in_bands.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > BUCKET_BLOCK)
    crowded = staged(crowded, "crowded-buckets")
    crowded = F.broadcast(crowded) if fits_broadcast(crowded) else crowded
    met = in_bands.join(crowded, "bucket", "left")
    # What is left for the window are buckets of at most BUCKET_BLOCK members.
    alone = F.count("*").over(Window.partitionBy("bucket")) == 1
    small = met.where("members IS NULL").withColumn("alone", alone).where("NOT alone").select("node", "bits", "bucket")
    large = _in_blocks(met.where("members IS NOT NULL"), "bucket", F.col("members"), BUCKET_BLOCK).select("node", "bits", "bucket")
    likely = small.sortWithinPartitions("bucket").mapInArrow(_likely_links, "a bigint, b bigint")
    likely = likely.union(large.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_likely_links, "a bigint, b bigint"))

    clusters = connected_components(likely)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    clusters = staged(clusters.join(sizes, "component").select("node", F.col("component").alias("cluster"), "members"), "clusters")
    wanted = F.broadcast(clusters) if fits_broadcast(clusters) else clusters
    relatives = documents.select(F.col("doc_id").alias("node"), "text").join(wanted, "node")
    relatives = _in_blocks(relatives, "cluster", F.col("members"), CLUSTER_BLOCK).select("node", "text", "cluster")
    exact = relatives.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(_exact_links, "a bigint, b bigint")

    components = connected_components(exact)
    labels = classes.select(*identity, "node").join(components, "node", "left")
    labels = labels.select(*identity, F.coalesce("component", "node").alias("class_component"))
    with_words = signed.where("n_shingles > 0").select("doc_id", *identity).join(labels, identity, "left")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = with_words.select("doc_id", "n_shingles", F.col("class_component").alias("component_id")).union(alone)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
