import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lastmile.llm.statistics import count_texts
from lastmile.llm.words import sorted_sets, text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXT = st.one_of(st.none(), st.text(alphabet="ab \n\t|é #A", max_size=60), st.text(max_size=30))


def expected_counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": text.count("\n") + 1,
        "n_chars": len(text),
        "n_distinct_words": len(set(found)),
    }


@settings(max_examples=150, deadline=None)
@given(st.lists(ODD_TEXT, max_size=8))
def test_counts_equal_a_plain_count(texts):
    got = count_texts(pa.array(texts, type=pa.string())).to_pylist()
    assert [{k: row[k] for k in expected_counts(None)} for row in got] == [expected_counts(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(ODD_TEXT, min_size=1, max_size=6), st.integers(1, 40))
def test_shingle_sets_do_not_depend_on_blocks(texts, block_bytes):
    def sizes(**options):
        column = pa.array(texts, type=pa.string())
        return [int(n) for b in text_blocks(column, fold_case=True, **options) for x in [sorted_sets(b.windows(5))[1]] for n in x[1:] - x[:-1]]

    plain = []
    for text in texts:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        plain.append(len({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}) if found else 0)
    assert sizes() == sizes(block_bytes=block_bytes) == plain
