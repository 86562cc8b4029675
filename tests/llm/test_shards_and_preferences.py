import random
import zlib
from collections import Counter, defaultdict

from lastmile.llm.preferences import preference_pairs
from lastmile.llm.sharding import balanced_shards, shard_plan


def check_shards(rows, placed, shards):
    counts = Counter(r.shard for r in placed)
    assert len(placed) == len(rows)
    assert max(counts.values(), default=0) - min((counts[s] for s in range(shards)), default=0) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(count))


def test_shards_are_even_and_keep_groups_together(documents):
    rows = [(i, f"text {i // 3}") for i in range(90)] + [(200 + i, f"single {i}é") for i in range(61)] + [(300, None), (301, ""), (None, "no id")]
    placed = balanced_shards(documents(rows), 8).collect()
    check_shards(rows, placed, 8)
    texts = dict(rows)
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode())) for r in placed)
    groups = defaultdict(set)
    for r in placed:
        groups[texts[r.doc_id]].add(r.shard)
    assert all(len(shards) == 1 for shards in groups.values())


def test_a_group_larger_than_a_shard_takes_as_few_shards_as_it_can(documents):
    rows = [(i, "copy") for i in range(60)] + [(100 + i, f"single {i}") for i in range(100)]
    placed = balanced_shards(documents(rows), 8).collect()
    check_shards(rows, placed, 8)
    assert len({r.shard for r in placed if r.doc_id < 100}) == 3


def test_shards_of_copies_only_and_of_nothing(documents):
    rows = [(1, "same")] * 21
    check_shards(rows, balanced_shards(documents(rows), 4).collect(), 4)
    assert balanced_shards(documents([]), 4).count() == 0


def test_tables_full_of_copies_keep_their_groups_together(documents):
    tens = [(i, f"text {i // 10}") for i in range(900)] + [(1000 + i, f"single {i}") for i in range(100)]
    pairs = [(i, "copy") for i in range(300)] + [(1000 + i, f"pair {i // 2}") for i in range(600)]
    for rows, most in ((tens, 0), (pairs, 7)):
        placed = balanced_shards(documents(rows), 8).collect()
        check_shards(rows, placed, 8)
        groups = defaultdict(set)
        for r in placed:
            groups[dict(rows)[r.doc_id]].add(r.shard)
        assert sum(len(shards) > 1 for shards in groups.values()) <= most


def test_texts_that_share_lines_come_together(documents):
    families = [(i, f"own {i}\nnotice {i // 10}\nfooter {i // 10}") for i in range(300)]
    copies = [(1000 + i, f"copied {i // 4}\nnotice {i // 40}") for i in range(120)]
    rows = families + copies + [(2000 + i, f"single {i}") for i in range(400)] + [(3000, None), (3001, ""), (3002, "\n \n")]
    placed = balanced_shards(documents(rows), 8).collect()
    check_shards(rows, placed, 8)
    shard = {r.doc_id: r.shard for r in placed}
    assert all(len({shard[i + k] for k in range(4)}) == 1 for i in range(1000, 1120, 4))
    apart = sum(10 - max(Counter(shard[i + k] for k in range(10)).values()) for i in range(0, 300, 10))
    # Ten texts dealt at random over eight shards leave about seven outside the fullest.
    assert apart < 60


def test_the_plan_fills_every_quota_and_divides_few_groups():
    source = random.Random(1)
    for _ in range(200):
        classes = {(source.randrange(1, 40), source.randrange(5)): source.randrange(1, 9) for _ in range(source.randrange(1, 20))}
        total = sum(copies * number for (copies, _), number in classes.items())
        quotas = [total // 5 + (shard < total % 5) for shard in range(5)]
        loads, divided = Counter(), 0
        for line in shard_plan([(*key, number) for key, number in classes.items()], quotas):
            members = []
            for place in line["places"]:
                members += [place["shard"]] * (place["upto"] - len(members))
            assert len(members) == line["copies"] * classes[line["copies"], line["wanted"]]
            loads.update(members)
            divided += sum(len(set(members[i : i + line["copies"]])) > 1 for i in range(0, len(members), line["copies"]))
        assert [loads[shard] for shard in range(5)] == quotas and divided < 5


TURNS = "array<struct<role:string,text:string>>"


def test_shared_turns_are_the_prompt_and_masks_cover_what_is_learned(spark):
    # Made-up conversations.
    start = [("system", "Be brief."), ("user", "Hi")]
    rows = [
        (1, [*start, ("assistant", "Hello!")], [*start, ("assistant", "No."), ("user", "Oh"), ("assistant", "Sorry")]),
        (2, start, start),
        (3, None, [("assistant", None)]),
        (4, [("user", "a")], [("user", "b"), ("assistant", "c")]),
        (5, [*start, ("assistant", "x")], start),
    ]
    table = spark.createDataFrame(rows, f"pair long, chosen {TURNS}, rejected {TURNS}")
    got = {r.pair: r for r in preference_pairs(table).collect()}
    assert got[1].prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n"
    assert got[1].chosen_completion == "<|assistant|>\nHello!<|end|>\n"
    assert [got[1].rejected_completion[a:b] for a, b in got[1].rejected_mask] == ["No.<|end|>\n", "Sorry<|end|>\n"]
    assert [got[1].chosen_completion[a:b] for a, b in got[1].chosen_mask] == ["Hello!<|end|>\n"]
    assert (got[2].prompt_turns, got[2].chosen_completion, got[2].contrast) == (2, "", False)
    assert (got[3].prompt, got[3].chosen_mask) == ("", [])
    assert [got[i].contrast for i in (1, 3, 4, 5)] == [True, False, False, False]
    assert preference_pairs(table.limit(0)).count() == 0
