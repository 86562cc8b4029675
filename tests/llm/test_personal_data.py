"""All personal data here is invented for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastmile.llm.jobs import document_personal_data
from lastmile.llm.personal_data import KINDS, all_spans, best_disjoint, labelled_windows, passes_luhn, personal_spans, train_tagger, usual_spans
from lastmile.llm.sequence_tagger import SequenceTagger
from tests.conftest import tables_dir


def plain_spans(text):
    """The usual patterns as they are written down, without any care for speed."""
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m.group().split("."))]
    card = [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
    card = [m.span() for m in card if 13 <= len(re.sub("[^0-9]", "", m.group())) <= 19 and passes_luhn(re.sub("[^0-9]", "", m.group()))]
    phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return [(kind, *span) for kind, spans in enumerate((email, ip, card, phone)) for span in spans]


def test_usual_spans_equal_the_plain_patterns():
    chance = random.Random(2)
    pieces = ["a", "b.c", "@", "@d", ".", "-", "+4", "1", "12", "300", "0", " ", "(", ")", "é", "4111111111111111", "1.2.3.4", "x@y.z", "+1 (017) 555-7713"]
    for _ in range(20_000):
        text = "".join(chance.choice(pieces) for _ in range(chance.randrange(14)))
        assert usual_spans(text) == plain_spans(text), text
    assert usual_spans("a" * 1_000_000) == usual_spans("a" * 1_000_000 + "@") == []
    assert len(usual_spans("7" * 500_000 + " a@b.c")) == 1
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_slopes_of_the_tagger():
    source = np.random.default_rng(0)
    tagger = SequenceTagger(10, 5, embedding=4, hidden=3)
    tagger.weights = {name: value.astype(np.float64) for name, value in tagger.weights.items()}
    symbols, tags = source.integers(0, 10, (3, 7)), source.integers(0, 5, (3, 7))
    slopes = tagger.slopes(symbols, tags)[1]
    for name, weights in tagger.weights.items():
        place = (symbols[0, 0], 1) if name == "embedding" else tuple(source.integers(0, size) for size in weights.shape)
        losses = []
        for change in (1e-3, -2e-3):
            weights[place] += change
            losses.append(tagger.slopes(symbols, tags)[0])
        weights[place] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slopes[name][place], abs=1e-3)


def test_best_disjoint_spans():
    spans = {(0, 0, 5): 3.0, (1, 4, 9): 4.0, (2, 9, 12): 1.0, (0, 5, 8): 2.0}
    assert best_disjoint(spans) == [(0, 0, 5), (0, 5, 8), (2, 9, 12)]
    assert best_disjoint({}) == []


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(spark.read.parquet(f"{tables_dir()}/documents.parquet"))


def test_held_out_windows(tagger):
    symbols, tags = labelled_windows(["Other words than in training, ", "ganz andere Wörter "], 1000, seed=9)
    begins = tags % 2 == 1
    begins[:, -30:] = False
    got = tagger.best_tags(symbols)[0]
    assert np.mean(got[begins] == tags[begins]) > 0.85
    assert np.mean(got[tags == 0] == 0) > 0.97


def test_unusual_spellings(tagger):
    chance, found = random.Random(3), 0
    for _ in range(200):
        number = next(n for n in iter(lambda: str(chance.randrange(10**15, 10**16)), None) if passes_luhn(n))
        card = chance.choice("./").join(number[k : k + 4] for k in range(0, 16, 4))
        text = f"The old number was {card} and nothing came of it, he said to them all."
        found += all_spans([text], tagger) == [[(2, 19, 19 + len(card), False)]]
    assert found > 140
    assert all_spans(["It was on 12.10.2024 at 10:30 that version 3.2 cost $4,000."], tagger) == [[]]


def test_addresses_without_digits_or_signs(tagger):
    """Invented addresses far from any digit or @ sign."""
    before, names, found = "Nothing else of note happened on the way to the old town that day. " * 20, ["anna", "martin", "lena.stone", "tomas"], 0
    spellings = [f"{name}{at}{site}{dot}org" for name in names for site in ("harbor", "milano", "stone") for at, dot in ((" (at) ", " dot "), (" [at] ", " [dot] "), (" at ", " dot "))]
    for spelled in spellings:
        found += all_spans([f"{before}Write to {spelled} before the summer ends. {before}"], tagger) == [[(0, len(before) + 9, len(before) + 9 + len(spelled), False)]]
    assert found > len(spellings) / 2
    assert all_spans([before, ""], tagger) == [[], []]


def test_spans_of_odd_texts(spark, documents, tagger):
    texts = [
        None, "", "No data at all.", "Write to anna.meier@mail.example today. " * 3000,
        " \n\t ", "é🙂 +1 (017) 555-7713",
    ]
    table = documents(list(enumerate(texts)))
    got = {r.doc_id: r.spans for r in table.select("doc_id", personal_spans(F.col("text"), table, tagger).alias("spans")).collect()}
    assert got[0] == got[1] == got[2] == []
    assert len(got[3]) == 3000 and all(span.usual for span in got[3])
    assert got[4] == []
    assert [tuple(s) for s in got[5]] == [("phone", 3, 20, True)]
    assert train_tagger(documents([]), steps=1).best_tags(np.full((1, 96), 32))[0].shape == (1, 96)


def test_digests_of_all_documents(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_dir()}/documents.parquet").collect()}
    rows = document_personal_data(spark, tables_dir()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        written = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(span[0] == kind for span in spans) for kind in range(4)]
        assert set(written.split(",")) <= set(row.spans.split(","))
