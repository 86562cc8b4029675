"""Which tokens of two tokenizers cover the same text, and how usual each pairing is in a corpus.

Both token series of a text are walked like two sorted lists that are merged: a step links the two current tokens and moves on the one
that ends first, or both where they end together, which cuts the text into groups. All texts of a block take their steps at
once, as one vector of positions; texts that are through leave it. Long texts are several lanes of `LANE_TOKENS` tokens each, so that
the number of steps does not depend on the longest text.

In the corpus, the number of documents that hold a pair is counted with plain aggregates. Pairs that many documents share are few
and bounded in number, so their counts are broadcast; the others meet theirs in a shuffled join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lastmile.llm.staging import staged
from lastmile.llm.words import text_blocks

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
LANE_TOKENS = 128
BLOCK_BYTES = 4 << 20
# Most pair counts that are broadcast, 16 bytes each.
SHARED_PAIRS = 1_000_000

# How a byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class TokenBytes:
    """The bytes of every token id, laid end to end."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.data[np.repeat(self.starts[ids] - before, lengths) + np.arange(lengths.sum())]


class ByteTokenizer:
    """A byte-level BPE vocabulary. Special tokens are ordinary text."""

    def __init__(self, vocabulary: bytes) -> None:
        content = json.loads(vocabulary)
        letters, ids = _byte_letters(), content["model"]["vocab"]
        merged = [ids["".join(merge) if isinstance(merge, list) else merge.replace(" ", "")] for merge in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids are not in the order of its merges")
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(letters[letter] for letter in token): number for token, number in ids.items() if token not in special}
        tokens = [b""] * (1 + max(ids.values()))
        for token, number in ranks.items():
            tokens[number] = token
        self.bytes = TokenBytes(tokens)
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._vocabulary = vocabulary

    @cached_property
    def _patient(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encoded(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # white space of a million characters is too much for its pattern matcher
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoded(" " + text) for text in texts]


class PieceTokenizer:
    """A sentence-piece vocabulary with byte fallback, which puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = TokenBytes([self._token(number) for number in range(self._model.get_piece_size())])

    def _token(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece[3:-1], 16)])
        if self._model.is_control(number) or self._model.is_unknown(number):
            return b""
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.uint32) for ids in self._model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_vocabulary: bytes, piece_model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_model)


def merged_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (a, b) of all tokens that overlap, and which of the links are cuts, where both tokens end.

    ends_a and ends_b are ascending byte offsets over all texts of a block; starts and stops delimit lanes of A tokens.
    """
    a, stop = starts, stops
    begin = np.where(a > 0, ends_a[a - 1], 0)
    b = np.searchsorted(ends_b, begin, side="right")
    links_a, links_b, cuts = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(end_a == end_b)
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        under_way = a < stop
        if not under_way.all():
            a, b, stop = a[under_way], b[under_way], stop[under_way]
    if not links_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)


def _counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


@lru_cache
def _decimals(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers of up to `width` digits, with room for one more letter, and how many each has."""
    numbers = np.arange(10**width).astype(f"S{width + 1}")
    digits = numbers.view(np.uint8).reshape(len(numbers), width + 1)
    return digits, np.count_nonzero(digits, axis=1)


@dataclass
class Alignment:
    """The tokens of some texts and their links. `rows_a` and `rows_b` tell each token's text."""

    n_texts: int
    ids_a: np.ndarray
    ids_b: np.ndarray
    rows_a: np.ndarray
    rows_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, texts: list[str], a: ByteTokenizer, b: PieceTokenizer) -> Alignment:
        """Align texts; an empty one, or one whose tokens do not spell it, has no tokens."""
        tokens_a, tokens_b = a.encode(texts), b.encode(texts)
        none = np.zeros(0, np.uint32)
        for row, text in enumerate(texts):
            spelt = np.frombuffer((" " + text).encode(), dtype=np.uint8)
            if not text or not all(np.array_equal(side.bytes.joined(ids[row]), spelt) for side, ids in ((a, tokens_a), (b, tokens_b))):
                tokens_a[row] = tokens_b[row] = none
        ids_a, ids_b = (np.concatenate([none, *tokens]).astype(np.int64) for tokens in (tokens_a, tokens_b))
        counts_a, counts_b = (np.array([len(ids) for ids in tokens], dtype=np.int64) for tokens in (tokens_a, tokens_b))
        bounds = _counts_to_bounds(counts_a)
        lanes = -(-counts_a // LANE_TOKENS)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        starts = np.repeat(bounds[:-1], lanes) + LANE_TOKENS * number
        stops = np.minimum(starts + LANE_TOKENS, np.repeat(bounds[1:], lanes))
        links = merged_in_lockstep(np.cumsum(a.bytes.lengths[ids_a]), np.cumsum(b.bytes.lengths[ids_b]), starts, stops)
        rows = np.arange(len(texts))
        return cls(len(texts), ids_a, ids_b, np.repeat(rows, counts_a), np.repeat(rows, counts_b), *links)

    def per_text(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=self.n_texts)

    @cached_property
    def last_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether each A and each B token is the last of its group."""
        last_a, last_b = np.zeros(len(self.ids_a), bool), np.zeros(len(self.ids_b), bool)
        last_a[self.links_a[self.cuts]] = True
        last_b[self.links_b[self.cuts]] = True
        return last_a, last_b

    def written_groups(self) -> list[bytes]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`, in decimal ids; empty without tokens."""
        last_a, last_b = self.last_tokens
        # A token stands after all tokens before it on its own side and those of the other side in finished groups.
        firsts_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
        ends_a = np.flatnonzero(last_a) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        place_a = np.arange(len(self.ids_a)) + firsts_b[group_a]
        place_b = np.arange(len(self.ids_b)) + (ends_a[group_b] if len(ends_a) else 0)
        numbers = np.empty(len(place_a) + len(place_b), dtype=np.int64)
        marks = np.empty(len(numbers), dtype=np.uint8)
        numbers[place_a], numbers[place_b] = self.ids_a, self.ids_b
        marks[place_a], marks[place_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
        digits, lengths = _decimals(len(str(numbers.max(initial=0))))
        lengths = lengths[numbers]
        letters = digits[numbers]
        letters[np.arange(len(numbers)), lengths] = marks
        letters = letters[np.arange(letters.shape[1]) <= lengths[:, None]]
        ends = np.cumsum(lengths + 1)
        tokens = self.per_text(self.rows_a) + self.per_text(self.rows_b)
        bounds = np.concatenate([[0], ends])[_counts_to_bounds(tokens)]
        written = letters.tobytes()
        return [written[start : max(start, end - 1)] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def pair_counts(self, codes_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links for every text's different pairs; a pair is A id * codes_b + B id."""
        pairs = self.ids_a[self.links_a] * codes_b + self.ids_b[self.links_b]
        span = int(pairs.max(initial=0)) + 1
        keys, times = np.unique(self.rows_a[self.links_a] * span + pairs, return_counts=True)
        return keys // span, keys % span, times

    def group_lists(self) -> list[list[tuple[list[int], list[int]]]]:
        """Each text's groups as pairs of id lists."""
        written = (groups.decode().split(";") if groups else [] for groups in self.written_groups())
        return [[tuple([int(x) for x in side.split(",")] for side in group.split("|")) for group in groups] for groups in written]


@dataclass(frozen=True)
class Vocabularies:
    """The files of both vocabularies. Their contents travel with the job, so executors need no copy of them."""

    byte_vocabulary: bytes
    piece_model: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Vocabularies:
        """From a folder, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        contents = []
        for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
            with open(os.path.join(folder, name), "rb") as file:
                contents.append(file.read())
        return cls(*contents)

    def tokenizers(self) -> tuple[ByteTokenizer, PieceTokenizer]:
        return tokenizer_pair(self.byte_vocabulary, self.piece_model)


def _alignments(texts: pa.Array, vocabularies: Vocabularies) -> Iterator[tuple[int, Alignment]]:
    for block in text_blocks(texts, block_bytes=BLOCK_BYTES):
        rows = texts.slice(block.first, block.n_rows).to_pylist()
        yield block.first, Alignment.of([text or "" for text in rows], *vocabularies.tokenizers())


def aligned_groups(documents: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """documents with `token_groups`: the smallest groups of tokens of both kinds that cover the same bytes, in text order.

    Each group is struct(a, b) of id arrays. Null and empty texts have none. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)
    group = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])

    @F.arrow_udf("array<struct<a:array<int>,b:array<int>>>")
    def groups(texts: pa.Array) -> pa.Array:
        lists = [[{"a": a, "b": b} for a, b in groups] for _, block in _alignments(texts, shared.value) for groups in block.group_lists()]
        return pa.array(lists, pa.list_(group))

    return documents.withColumn("token_groups", groups.asNondeterministic()(F.col("text")))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned_rows(documents: DataFrame, vocabularies: Vocabularies, codes_b: int) -> DataFrame:
    """Token counts, digest and different pairs of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)
    rows = documents.select("doc_id", "text")
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, groups_sha256 string, pairs array<struct<pair:bigint,times:int>>"

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _alignments(batch["text"], shared.value):
                rows, pairs, times = block.pair_counts(codes_b)
                pairs = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times.astype(np.int32))], names=["pair", "times"])
                bounds = pa.array(_counts_to_bounds(block.per_text(rows)).astype(np.int32))
                counts = [
                    block.per_text(block.rows_a), block.per_text(block.rows_b),
                    block.per_text(block.rows_a[block.last_tokens[0]]), block.per_text(block.rows_a[block.links_a]),
                ]
                digests = [sha256(groups).hexdigest() if groups else "" for groups in block.written_groups()]
                columns = [batch["doc_id"].slice(first, block.n_texts), *map(pa.array, counts), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(bounds, pairs)], names=["doc_id", *_COUNTS, "groups_sha256", "pairs"])

    return rows.mapInArrow(align, schema)


def pairing_strength(documents: DataFrame, vocabularies: Vocabularies, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """How each document's tokens of both kinds overlap, and how usual its pairings are among all documents.

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links, and groups_sha256 over `a1,a2|b1;a3|b2,b3`. The count of a pair is
    the number of documents, repeated rows included, that link it. count_sum adds up the counts of a document's links; n_best
    counts the links whose pair has the highest count of its A token. Null and empty texts, and those that the tokens do not spell, have
    zeros and an empty digest.
    """
    codes_b = len(vocabularies.tokenizers()[1].bytes.lengths)
    aligned = _aligned_rows(documents, vocabularies, codes_b).withColumn("row", F.monotonically_increasing_id())
    aligned = staged(aligned, "alignments")
    counts = staged(aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    token = F.floor(F.col("pair") / codes_b)
    # One row per token of the vocabulary at most.
    highest = F.broadcast(counts.groupBy(token.alias("token")).agg(F.max("documents").alias("highest")))
    counts = counts.join(highest, token == F.col("token")).select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))

    level = F.floor(F.log2("documents"))
    common, least = 0, 64
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        common += row["count"]
        if common > shared_pairs:
            break
        least = row["level"]
    usual = F.broadcast(counts.where(level >= least))
    links = aligned.select("row", F.inline("pairs"))
    met = links.join(usual, "pair").unionByName(links.join(usual.select("pair"), "pair", "left_anti").join(counts.where(level < least), "pair"))
    sums = met.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    zero = F.lit(0).cast("bigint")
    return aligned.join(sums, "row", "left").select(
        "doc_id", *_COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
