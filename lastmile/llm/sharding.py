"""Even shards that keep related texts together, by balanced label propagation.

Documents with equal texts form a group, and groups are neighbours when they share a line. A plan first places every group whole
while quotas of rows allow it. Fewer groups are divided than there are shards. Then labels spread in rounds: a line takes the shard
that most of its groups are in, and a group wants the shard that most of its lines took. Groups of one size that want to
cross in opposite directions change places, and groups without neighbours make room for the rest, so every round leaves
the shards exactly as even as before. Rounds go on until the cut, the number of links between a line and groups outside its shard, stops falling.
Everything on the tables is joins, aggregates and windows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.staging import staged
from lastmile.operators.skew import frequent_keys, salted_join

BUCKET_ROWS = 50_000
# Propagation ends after a round that lowers the cut by less than this share.
LEAST_GAIN = 0.01

_GROUP = ["text_hash", "size", "text_crc32"]
_PLAN = "array<struct<copies:bigint,wanted:int,places:array<struct<upto:bigint,shard:int>>>>"


def running_total(rows: DataFrame, keys: list[str], amount: str, name: str, buckets: int) -> DataFrame:
    """Add the sum of `amount` over the rows of the same keys that come earlier in an order fixed by their hash.

    Rows are summed within hash buckets and buckets among themselves, so no task sees all rows of a key.
    """
    columns = rows.columns
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    sums = dealt.groupBy(*keys, "_bucket").agg(F.sum(amount).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_sum")
    sums = sums.select(*keys, "_bucket", before.alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.sum(amount).over(inside) - F.col(amount)
    return dealt.withColumn("_own", own).join(sums, [*keys, "_bucket"]).select(*columns, (F.col("_before") + F.col("_own")).alias(name))


def shard_plan(classes: Iterable[tuple[int, int, int]], quotas: list[int]) -> list[dict]:
    """Where the groups of each class go, for classes of (copies, wanted shard, number of groups).

    The members of a class stand in one line, group after group; its places are (upto, shard): members before `upto`, and
    not before an earlier place's, go to that shard.
    """
    room = list(quotas)
    plan = []
    by_size: dict[int, dict[int, int]] = {}
    for copies, wanted, number in classes:
        by_size.setdefault(copies, {})[wanted] = number
    for copies in sorted(by_size, reverse=True):
        waiting = {}
        places: dict[int, list[dict]] = {}
        for wanted, number in sorted(by_size[copies].items()):
            whole = min(number, room[wanted] // copies)
            room[wanted] -= whole * copies
            places[wanted] = [{"upto": whole * copies, "shard": wanted}] if whole else []
            waiting[wanted] = number - whole
        for wanted, number in waiting.items():
            done = (by_size[copies][wanted] - number) * copies
            left = number * copies
            while left:
                shard = max(range(len(room)), key=room.__getitem__)
                # Whole groups while one fits, else a part of the next group, which then goes on in the next shard.
                begun = left % copies
                taken = min(left, room[shard] // copies * copies) if not begun else min(begun, room[shard])
                taken = taken or min(left, room[shard])
                room[shard] -= taken
                left -= taken
                done += taken
                places[wanted].append({"upto": done, "shard": shard})
        plan += [{"copies": copies, "wanted": wanted, "places": found} for wanted, found in places.items()]
    return plan


def shared_lines(documents: DataFrame) -> tuple[DataFrame, list]:
    """(text_hash, line) for every line with a word that several different texts hold, and the most frequent of these lines."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    hashes = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))
    links = staged(documents.select(F.xxhash64("text").alias("text_hash"), F.explode(hashes).alias("line")).distinct(), "lines")
    frequent = frequent_keys(links, "line")
    several = links.groupBy("line").count().where("count > 1").select("line")
    return staged(salted_join(links, several, "line", "left_semi", frequent), "shared-lines"), frequent


def wanted_shards(links: DataFrame, frequent: list) -> tuple[DataFrame, int]:
    """(text_hash, wanted) for links (text_hash, line, shard), and the present cut. On a tie a text wants to stay."""
    counts = links.groupBy("line", "shard").agg(F.count("*").alias("texts"))
    most = F.max(F.struct("texts", F.xxhash64("line", "shard").alias("tie"), "shard")).alias("most")
    labels = staged(counts.groupBy("line").agg(most, F.sum("texts").alias("texts")), "labels")
    cut = labels.agg(F.sum(F.col("texts") - F.col("most.texts"))).first()[0] or 0
    labelled = salted_join(links, labels.select("line", F.col("most.shard").alias("label")), "line", "inner", frequent)
    votes = labelled.groupBy("text_hash", "shard", "label").agg(F.count("*").alias("votes"))
    best = F.max(F.struct("votes", (F.col("label") == F.col("shard")).alias("stays"), F.xxhash64("text_hash", "label").alias("tie"), "label"))
    return votes.groupBy("text_hash").agg(best["label"].alias("wanted")), cut


def exchanged(placed: DataFrame, wanted: DataFrame, shards: int, turn: int, buckets: int) -> DataFrame:
    """Groups after one round of exchanges; every shard keeps its number of rows.

    Between two shards, as many groups of one size go one way as the other. Those that want to cross go first; where they are too few
    on one side, groups without neighbours fill up. Each round offers these to another shard. Divided groups stay.
    """
    offer = F.pmod(F.col("shard") + 1 + F.pmod(F.xxhash64("text_hash", F.lit(turn)), F.lit(shards - 1)), F.lit(shards)).cast("int")
    movable = placed.where("parts IS NULL").join(wanted, "text_hash", "left")
    movable = movable.select(*_GROUP, "copies", "shard", F.col("wanted").isNotNull().alias("eager"), F.coalesce("wanted", offer).alias("to"))
    movable = staged(movable.where(F.col("to") != F.col("shard")), "movable")

    ways = movable.groupBy("copies", "shard", "to").agg(F.count_if("eager").alias("eager"), F.count_if(~F.col("eager")).alias("free"))
    back = ways.select("copies", F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("eager").alias("eager_back"), F.col("free").alias("free_back"))
    ways = ways.join(back, ["copies", "shard", "to"])
    goes = F.array(
        F.struct(F.lit(True).alias("eager"), F.least(F.col("eager"), F.col("eager_back") + F.col("free_back")).alias("places")),
        F.struct(F.lit(False).alias("eager"), F.least(F.col("free"), F.col("eager_back") - F.col("eager")).alias("places")),
    )
    # One row per size of group and way. All groups together hold the table's rows, so with n of them there are at most sqrt(2 n) sizes.
    places = F.broadcast(ways.select("copies", "shard", "to", F.inline(goes)).where("places > 0"))
    way = ["copies", "shard", "to", "eager"]
    chosen = movable.join(places, way).withColumn("one", F.lit(1).cast("bigint"))
    moved = running_total(chosen, way, "one", "turn", buckets).where("turn < places").select(*_GROUP, "to")
    return placed.join(moved, _GROUP, "left").select(*_GROUP, "copies", F.coalesce("to", "shard").alias("shard"), "parts")


def propagated(placed: DataFrame, documents: DataFrame, shards: int, buckets: int, least_gain: float = LEAST_GAIN) -> DataFrame:
    """The placement of groups with the smallest cut that rounds of exchanges reach."""
    links, frequent = shared_lines(documents)
    best, least, turn = placed, None, 0
    while True:
        homes = placed.where("parts IS NULL").select("text_hash", "shard")
        wanted, cut = wanted_shards(staged(links.join(homes, "text_hash"), "links"), frequent)
        gained = least is None or cut < least * (1 - least_gain)
        if least is None or cut < least:
            best, least = placed, cut
        if not gained or not cut or shards < 2:
            return best
        turn += 1
        placed = staged(exchanged(placed, wanted, shards, turn, buckets), "places")


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of documents (doc_id, text, ...).

    Row counts of any two shards differ by at most one, fewer than `shards` groups of equal texts are divided, and slots run from 0 without gaps. `size` is the text's UTF-8 bytes plus
    one and text_crc32 its checksum; a null text counts as empty for both, and null texts form a group like any other. Repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        documents.select(
            "doc_id",
            F.when(F.col("text").isNull(), 0).otherwise(F.xxhash64("text")).alias("text_hash"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "sizes",
    )
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    buckets = max(8, total // BUCKET_ROWS)
    one = F.lit(1).cast("bigint")

    start = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(shards)).cast("int")
    cells = rows.groupBy(*_GROUP, start.alias("shard")).agg(F.count("*").alias("members"))
    most = F.max(F.struct("members", F.xxhash64("text_hash", "shard").alias("tie"), "shard"))["shard"]
    groups = staged(cells.groupBy(*_GROUP).agg(F.sum("members").alias("copies"), most.alias("wanted")).withColumn("one", one), "groups")
    classes = groups.groupBy("copies", "wanted").count().collect()
    plan = json.dumps(shard_plan([tuple(row) for row in classes], quotas))
    plan = documents.sparkSession.range(1).select(F.inline(F.from_json(F.lit(plan), _PLAN)))

    # A group's members stand in its class from `first` on; `places` tells which of them go where.
    turns = running_total(groups, ["copies", "wanted"], "one", "turn", buckets).join(F.broadcast(plan), ["copies", "wanted"])
    first = F.col("turn") * F.col("copies")
    ends = F.transform("places", lambda place: F.struct((place["upto"] - first).alias("upto"), place["shard"].alias("shard")))
    placed = turns.select(*_GROUP, "copies", F.filter(ends, lambda place: place["upto"] > 0).alias("places"))
    divided = F.col("places")[0]["upto"] < F.col("copies")
    placed = placed.select(*_GROUP, "copies", F.col("places")[0]["shard"].alias("shard"), F.when(divided, F.col("places")).alias("parts"))
    placed = propagated(staged(placed, "places"), documents, shards, buckets)

    whole = rows.join(placed.where("parts IS NULL"), _GROUP).select("doc_id", "size", "text_crc32", "shard")
    shared = F.broadcast(placed.where("parts IS NOT NULL").select(*_GROUP, "parts"))
    numbered = running_total(rows.join(shared, _GROUP, "left_semi").withColumn("one", one), _GROUP, "one", "turn", buckets)
    parts = numbered.join(shared, _GROUP).select(
        "doc_id", "size", "text_crc32", F.filter("parts", lambda part: part["upto"] > F.col("turn"))[0]["shard"].alias("shard")
    )
    result = staged(whole.union(parts).withColumn("one", one), "placed")
    return running_total(result, ["shard"], "one", "slot", buckets).drop("one")
