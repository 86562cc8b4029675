"""Texts here are made up for the tests."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from lastmile.llm.token_alignment import Vocabularies, aligned_groups, pairing_strength
from tests.llm.conftest import words

LETTERS = [*range(33, 127), *range(161, 173), *range(174, 256)]
TEXTS = [
    "A plain sentence, twice over. A plain sentence, twice over.", "Größe, façade, 東京 and 🙂🙂!", "<|endoftext|> <s> <0x41>", "x", " ", "\n\n  tabs\tand\r\n",
    None, "", "a piece mark ▁ inside", words(600, 3), "x" * 2000 + " " * 700, "A plain sentence, twice over. A plain sentence, twice over.",
]


def expected(texts):
    """Links and groups of every text by comparing all tokens with all others, straight from the vocabulary files."""
    folder = os.environ["TOKENIZER_DIR"]
    bytewise = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {chr(b): b for b in LETTERS} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in LETTERS)}
    found = []
    for text in texts:
        a = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        spans, spelt = [], []
        for ids, content in (
            (a, [bytes(byte_of[c] for c in bytewise.id_to_token(i)) for i in a]),
            (b, [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]),
        ):
            ends = [sum(map(len, content[: k + 1])) for k in range(len(content))]
            spans.append([(i, end - len(c), end) for i, c, end in zip(ids, content, ends)])
            spelt.append(b"".join(content))
        if not text or spelt != [(" " + text).encode()] * 2:
            found.append(([], ""))
            continue
        links = [(i, j) for i, start, end in spans[0] for j, begin, stop in spans[1] if start < stop and begin < end]
        cuts = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
        groups = [[",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in spans] for low, high in zip([0, *cuts], cuts)]
        found.append((links, ";".join("|".join(group) for group in groups)))
    return found


def test_pairings_equal_brute_force(documents):
    rows = documents(list(enumerate(TEXTS)))
    wanted = expected(TEXTS)
    count = Counter(pair for links, _ in wanted for pair in set(links))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for shared in (1_000_000, 20):
        got = {r.doc_id: r for r in pairing_strength(rows, Vocabularies.read(), shared).collect()}
        assert len(got) == len(TEXTS)
        for number, (links, groups) in enumerate(wanted):
            row = got[number]
            assert (row.n_links, row.count_sum) == (len(links), sum(count[pair] for pair in links))
            assert row.n_best == sum(count[pair] == best[pair[0]] for pair in links)
            assert row.n_groups == (groups.count(";") + 1 if groups else 0)
            assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert pairing_strength(rows.limit(0), Vocabularies.read()).count() == 0


def test_groups_spell_their_text_and_other_columns_stay(documents):
    rows = aligned_groups(documents(list(enumerate(TEXTS))), Vocabularies.read()).orderBy("doc_id").collect()
    assert rows[0].source == "made-up" and rows[6].token_groups == []
    written = ";".join(f"{','.join(map(str, g.a))}|{','.join(map(str, g.b))}" for g in rows[1].token_groups)
    assert written == expected(TEXTS[1:2])[0][1]


def test_white_space_too_long_for_the_fast_splitter(documents):
    got = pairing_strength(documents([(1, " " * 2_000_000 + "x")]), Vocabularies.read()).first()
    assert got.n_a > 1_000_000 and got.n_links >= got.n_a
