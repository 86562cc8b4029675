import re

from lastmile.llm import near_duplicates as nd
from lastmile.llm.components import connected_components
from tests.llm.conftest import words


def brute_force(rows):
    """Components from comparing every two shingle sets."""
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least = min(component[a], component[b])
                    changed |= component[a] != least or component[b] != least
                    component[a] = component[b] = least
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def made_up_rows():
    base = words(80, 1).split()
    rows = [(100, " ".join(base)), (3, " ".join(base).upper()), (7, None), (8, ""), (9, " \n\t"), (10, "one two"), (11, "One  two"), (12, "one")]
    for k in range(40):
        changed = list(base)
        for place in range(k % 7):
            changed[(k * 11 + place * 13) % 80] = f"new{k}"
        rows.append((200 + k, " ".join(changed)))
    rows += [(300 + k, words(60, 50 + k) + " " + words(12, 2)) for k in range(10)]
    rows += [(400, words(20_000, 9)), (401, words(20_000, 9) + " more")]
    return rows


def test_components_equal_brute_force(documents):
    rows = made_up_rows()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_groups_over_the_block_size_lose_no_link(documents, monkeypatch):
    monkeypatch.setattr(nd, "BUCKET_BLOCK", 6)
    monkeypatch.setattr(nd, "CLUSTER_BLOCK", 6)
    rows = made_up_rows()[:-2]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_repeated_and_unnamed_rows_and_an_empty_table(documents):
    text = words(30, 4)
    rows = nd.near_duplicates(documents([(5, text), (5, text), (None, text), (None, words(30, 5))])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True)]
    assert nd.near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(70, 70), (80, 90), (None, 3)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(61)}, 80: 80, 90: 80}
    assert len(rows) == 63
