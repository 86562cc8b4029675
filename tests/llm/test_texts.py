import random
import re
import time

import pytest
from pyspark.sql import functions as F

from lastmile.llm.decontamination import LEAST_EQUAL, LEAST_WORDS, MASKS, SPAN, benchmark_overlaps
from lastmile.llm.html_text import main_text
from lastmile.llm.line_dedup import remove_repeated_passages
from lastmile.llm.packing import best_fit, pack_documents
from tests.llm.conftest import words


def leaks(spark, table, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {}
    for r in sorted(benchmark_overlaps(table, benchmark).collect()):
        found.setdefault((r.doc_id, r.item_id), []).append((r.first_word, r.n_words, r.n_equal))
    return found


def test_masks_hit_every_overlap_that_counts():
    from itertools import combinations

    for changed in combinations(range(LEAST_WORDS), LEAST_WORDS - LEAST_EQUAL):
        assert any(not {start + place for place in mask} & set(changed) for mask in MASKS for start in range(LEAST_WORDS - SPAN + 1))


def test_overlaps_survive_substitutions_and_spare_clean_texts(spark, documents):
    item = words(30, 1).split()
    changed = [w if k % 8 else "other" for k, w in enumerate(item)]
    rows = [
        (1, words(50, 2) + " " + " ".join(item).upper() + " " + words(50, 3)),
        (2, " ".join(changed)),
        (3, words(200, 4)),
        (4, " ".join(item[:9])),
        (5, None),
        (6, ""),
        (7, " ".join([words(9000, 5), *item[10:25], words(50, 6), *item[5:25]])),
    ]
    got = leaks(spark, documents(rows), [(1, " ".join(item)), (2, None), (3, "too short"), (None, "")])
    assert got[1, 1] == [(50, 30, 30)]
    assert got[7, 1] == [(9000, 15, 15), (9065, 20, 20)]
    assert set(got) == {(1, 1), (2, 1), (7, 1)}
    assert leaks(spark, documents(rows), []) == {}


def test_overlaps_equal_brute_force(spark, documents):
    chance = random.Random(4)
    items = [words(chance.randint(13, 40), 100 + k, 40).split() for k in range(12)]
    texts = []
    for k in range(60):
        text = words(chance.randint(0, 60), 200 + k, 40).split()
        for item in chance.sample(items, chance.randint(0, 3)):
            start = chance.randrange(len(item) - 8)
            piece = [w if chance.random() < 0.85 else "other" for w in item[start : start + chance.randint(8, 40)]]
            at = chance.randint(0, len(text))
            text[at:at] = piece
        texts.append(text)
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for a in range(len(text) - LEAST_WORDS + 1):
                for b in range(len(item) - LEAST_WORDS + 1):
                    if sum(text[a + k] == item[b + k] for k in range(LEAST_WORDS)) >= LEAST_EQUAL:
                        expected.add((d, i, a))
    got = leaks(spark, documents([(d, " ".join(text)) for d, text in enumerate(texts)]), [(i, " ".join(item)) for i, item in enumerate(items)])
    assert len(expected) > 100 and set(got) == {(d, i) for d, i, _ in expected}
    for d, i, a in expected:
        assert any(start < a + LEAST_WORDS and a < start + n_words for start, n_words, _ in got[d, i])


def test_repeated_passages_go_and_everything_else_stays(documents):
    passage, short = words(60, 1), words(20, 2)
    parts = [words(20, 3), words(20, 4), words(20, 5)]
    rows = [
        (1, f"{words(30, 6)}\n{passage}\n{short}"),
        (2, f"{words(30, 7)}\n{passage}\n{words(30, 8)}\n{short}"),
        (3, "\n".join(parts)),
        (4, "\n".join([words(10, 9), *parts, "", words(10, 10)])),
        (5, f"{passage}x\n{passage}x"),
        (6, None),
        (7, ""),
        (8, f"{words(30, 6)}\n{passage}\n{short}"),
    ]
    got = {r.doc_id: (r.text, r.deleted_lines) for r in remove_repeated_passages(documents(rows)).collect()}
    texts = dict(rows)
    assert got[1] == (texts[1], 0) and got[3] == (texts[3], 0)
    assert got[2] == (f"{words(30, 7)}\n{words(30, 8)}\n{short}", 1)
    assert got[4] == (f"{words(10, 9)}\n\n{words(10, 10)}", 3)
    last = passage.split()[-1]
    assert got[5] == (f"{last}x", 2)
    assert got[6] == (None, 0) and got[7] == ("", 0) and got[8] == ("", 3)


def test_passages_go_wherever_their_lines_begin_and_end(documents):
    passage, other = words(50, 1), words(49, 2)
    broken = passage.replace(" ", "\n", 3)
    rows = [
        (1, f"{words(9, 3)} {passage} {words(9, 4)} {other}"),
        (2, f"{words(9, 5)} {broken} {words(9, 6)}\n{other}"),
        (3, f"{words(70, 7)} {words(9, 8)} {words(70, 7)}"),
        (4, "again " * 60),
        (5, "more " * 230),
        (6, f"{words(9, 9)} {'again ' * 55}"),
    ]
    got = {r.doc_id: (r.text, r.deleted_lines) for r in remove_repeated_passages(documents(rows)).collect()}
    assert got[1] == (rows[0][1], 0)
    assert got[2] == (f"{words(9, 5)}\n{words(9, 6)}\n{other}", 4)
    assert got[3] == (f"{words(70, 7)} {words(9, 8)}", 1)
    # A run that repeats itself keeps its first occurrence, and loses what later repeats it.
    assert got[4] == (rows[3][1], 0)
    assert got[5] == (" ".join(["more"] * 50), 1)
    assert got[6] == (words(9, 9), 1)


def test_other_columns_pass_through_whatever_their_names(documents):
    passage = words(60, 1)
    names = ["version", "row", "deleted", "shorter", "deleted_lines"]
    table = documents([(1, passage), (2, f"{passage}\nnew")]).withColumns({name: F.lit(name) for name in names})
    got = remove_repeated_passages(table).orderBy("doc_id").collect()
    assert [(r.text, r.deleted_lines, r.version, r.row, r.deleted, r.shorter) for r in got] == [
        (passage, 0, "version", "row", "deleted", "shorter"), ("new", 1, "version", "row", "deleted", "shorter")
    ]


def test_repeated_rows_count_as_one_document(documents):
    passage = words(60, 1)
    rows = remove_repeated_passages(documents([(1, passage), (1, passage), (None, passage)])).collect()
    assert sorted((r.doc_id or 0, r.text == passage) for r in rows) == [(0, True), (1, False), (1, False)]
    assert remove_repeated_passages(documents([])).count() == 0


def test_packing_places_every_token_once(documents):
    rows = [(i, "x" * (i * 37 % 500)) for i in range(300)] + [(900, "y" * 25_000), (901, None), (902, ""), (5, "x" * 185)]
    placed = pack_documents(documents(rows), F.length("text") + 1, capacities=(256, 1024, 4096), group_pieces=100).collect()
    total = sum(len(t) + 1 for _, t in rows if t is not None)
    assert sum(r.length for r in placed) == total
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length, r.used, r.capacity))
    for parts in by_sequence.values():
        end = 0
        for offset, length, used, capacity in sorted(parts):
            assert offset == end
            end += length
        assert end == used <= capacity and capacity == min(c for c in (256, 1024, 4096) if c >= used)
    assert sorted((r.start, r.length) for r in placed if r.doc_id == 900)[-1][0] == 24_576
    assert pack_documents(documents([]), F.length("text")).count() == 0


def test_best_fit_opens_the_cheapest_length_and_shrinks_the_last():
    sequence, offset, capacities = best_fit([900, 600, 100, 100], (256, 1024, 2048))
    assert (sequence, offset, capacities) == ([0, 1, 0, 1], [0, 0, 900, 600], [1024, 1024])
    assert best_fit([100], (256, 1024))[2] == [256]


# Made-up page with the usual surroundings of an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header><a href=/>Home</a> No</header>
<div id="cookieNotice">No cookies</div><div class="layout"><div class="post-content"><header><h1>Title &amp; more</h1></header>
<p>First   para<b>graph</b> of the text&nbsp;which is rather long.<script>var a = "<p>no</p>";</script><p>Short.<ul><li>one<li>two</ul>
<form>No <input> form</form><div class="ad-slot">No</div><p>Last paragraph, quite long as well.</p><p>See <a href=x>this link</a></p></div>
<div class="sidebar"><p>No sidebar text, however long it may get to be here.</p></div></div>
<section id="comments"><p>No comments, however long they may be.</p></section><footer>No</footer></body></html>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (PAGE, "Title & more First paragraph of the text which is rather long. Short. one two Last paragraph, quite long as well. See this link"),
        (None, ""),
        ("", ""),
        ("plain &lt;text", "plain <text"),
        ("<p>a<br>b<p>c", "a b c"),
        ("<script>never closed", ""),
        ("<article>" + "<p>word</p>" * 3000 + "</article>", " ".join(["word"] * 3000)),
    ],
)
def test_main_text(html, text):
    assert re.sub(r"\s", " ", main_text(html)) == text


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class='content has-sidebar'", "form action=/"])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_an_article_inside_a_named_wrapper_or_form_stays(wrapper, inner):
    text = "A made-up article that is long enough to be the content of its page."
    around = f"<{wrapper}><{inner}><p>{text}</p></{inner}><div class='comments'><p>No.</p></div></{wrapper.split()[0]}>"
    assert main_text(f"<body><nav>Home</nav>{around}<div class=sidebar>No</div></body>") == text


LONG = "A made-up sentence that is long enough to be content. " * 12


@pytest.mark.parametrize(
    "body, text",
    [
        (f"<article><header><h1>Title</h1></header><div class=entry><p>{LONG}</p></div></article>", f"Title {LONG}"),
        (f"<article><section><p>{LONG}</p></section><section><p>Short end.</p></section></article>", f"{LONG}Short end."),
        (f"<div class=post><div class=lead>A lead.</div><div class=text><p>{LONG}</p></div></div>", f"A lead. {LONG}"),
        (f"<nav><ul><li><a href=/>Home</a></ul><main><p>{LONG}</p></main>", LONG),
        (f"<nav><ul><li><a href=/>Home</a></ul><div class=text><p>{LONG}</p></div>", LONG),
        (f"<div class=part><p>{LONG}</p></div><div class=part><p>End.</p></div>", f"{LONG}End."),
        (f"<main><h1>Title</h1><article><p>{LONG}</p></article></main>", f"Title {LONG}"),
        (f"<h1>Title</h1><p>By a writer.</p><article><p>{LONG}</p></article><p>Beside it.</p>", f"Title By a writer. {LONG}"),
    ],
)
def test_articles_stay_whole(body, text):
    menu = "<nav><a href=/a>One</a> <a href=/b>Two</a></nav>"
    assert main_text(f"<html><head><title>No</title><body>{menu}{body}<footer>No</footer></body></html>") == text.strip()


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    assert main_text("<div>word" * 100_000) == " ".join(["word"] * 100_000)
    assert main_text("<li><b>" * 50_000 + "<h2>x</section>" * 50_000).startswith("x x")
    assert time.process_time() - start < 60
