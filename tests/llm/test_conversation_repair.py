"""All conversations here are made up for the tests."""

import hashlib
import random
import re
from functools import cache

from lastmile.llm.conversation_repair import BLANK, DUPLICATE, TRUNCATED, ConversationRepair, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """Cost and letters of the best edits, by trying them all with up to three insertions in one place."""

    @cache
    def best(at, roles):
        found = []
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, ""))
        steps = []
        if at < len(rows):
            role, fault = rows[at]
            steps.append((2, "D", 1, ""))
            if fault not in (BLANK, DUPLICATE):
                extra = 5 * (fault == TRUNCATED)
                steps += [(extra, "K", 1, role[:1]), (extra + 1, "R", 1, "u"), (extra + 1, "R", 1, "a")]
        if len(roles) < len(rows) + 3:
            steps += [(5, "I", 0, "u"), (5, "I", 0, "a")]
        for cost, letter, ahead, initial in steps:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                rest = best(at + ahead, roles + initial)
                if rest:
                    found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    return best(0, "")


def test_edits_equal_brute_force():
    chance = random.Random(5)
    for _ in range(400):
        rows = [(chance.choice(["user", "assistant", "system", " "]), chance.choice([0, 0, 0, BLANK, DUPLICATE, TRUNCATED])) for _ in range(chance.randrange(8))]
        letters, left = [], []
        repair = ConversationRepair(lambda edit: (letters.append(edit.kind), left.append(edit.role)))
        for role, fault in rows:
            repair.add(role, "text", fault)
        assert (repair.finish(), "".join(letters)) == cheapest(tuple(rows)), rows
        assert re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role in left))


def test_long_conversations_keep_only_open_edits():
    settled = []
    repair = ConversationRepair(settled.append)
    for k in range(20_000):
        repair.add(("user", "assistant")[k % 2], "text.", 0)
        assert k - len(settled) < 12
    for _ in range(20_000):
        repair.add("system", "text.", 0)
    assert repair.finish() == 20_000 and len(settled) == 40_000


def test_report_on_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Why?"), (1, 1, "assistant", "So."),
        (2, None, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "assistant", None), (2, 6, None, "So.\n"),
        (3, 1, "user", "no end"), (3, 1, "user", "no end"),
        (None, 4, "assistant", "Alone. " * 30_000),
    ]
    table = spark.createDataFrame([(*row, "another column") for row in rows], TURNS)
    got = {r.conv_id: r for r in repair_report(table).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Why?\nassistant:So.").hexdigest()
    assert tuple(got[2])[1:8] == (1, 1, 1, 0, 2, 5, "KDDR")
    assert tuple(got[3])[1:8] == (0, 0, 1, 1, 1, 4, "DD")
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 2, "D")

    turns = repaired_turns(table).orderBy("conv_id", "position").collect()
    assert [tuple(r)[1:] for r in turns if r.conv_id == 2] == [(0, "K", "user", "Why?"), (1, "R", "assistant", "So.\n")]
    assert repair_report(table.limit(0)).count() == repaired_turns(table.limit(0)).count() == 0
