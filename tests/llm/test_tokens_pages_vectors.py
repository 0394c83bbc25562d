"""Token packing and files as exact round trips, page text, and neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from epipanel.llm import packing, page_text, permutation_index, token_files
from epipanel.llm.tokens import text_encoder, tokenizer_path

# Texts made up for the test, some with characters that tokenizers and Python split differently.
TEXTS = [None, "", " \n", "It's the end, the END.", "a\x1cb  c d", "naïve İstanbul ΣΑΣ, x2y...", "<|endoftext|> 12", "word, " * 5000]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)


def test_letters_and_marks_encode_like_whole_texts():
    encode, tokenizer = text_encoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    letters = [f"a{chr(c)}b" for c in range(0x80, 0x3000) if chr(c).isalpha()]
    marks = ["<|ENDOFTEXT|> a<|endoftext|>. b<|endoftext|>,x", "don't. it'S, (x'll) \"he''s\"", "e\u0301 \u0301e 12.,3 4$$$ [x]] #a#"]
    for text in [*letters, *marks]:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_encode_like_whole_texts(encoded):
    encode = text_encoder(tokenizer_path())
    assert [encode(text) + b"\1\0\0\0" for text in TEXTS] == encoded


def test_packing_loses_nothing(docs, encoded):
    pieces = packing.pack_documents(docs, tokenizer_path(), capacity=512).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id is not None:
            assert p.ids == encoded[p.doc_id][4 * p.start : 4 * (p.start + p.length)]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1] and length > 0
            ends.append(offset + length)
        assert ends[-1] <= 512
    lengths = {}
    for p in pieces:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
    assert all(lengths[i] == len(ids) // 4 * (2 if i == 3 else 1) for i, ids in enumerate(encoded))
    assert packing.pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_packing_fills_sequences_and_balances_their_cost():
    lengths = np.random.default_rng(1).integers(1, 1500, 800)
    places = packing.balanced_places(lengths, 2048)
    used = max(sequence for _, _, _, sequence, _ in places) + 1
    assert used == -(-int(lengths.sum()) // 2048)
    cost = np.zeros(used)
    for _, _, length, sequence, _ in places:
        cost[sequence] += length + length**2 / 2048
    assert cost.std() / cost.mean() < 0.2


def test_token_files_round_trip(docs, encoded, tmp_path):
    manifest = token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_path())
    rows = token_files.read_token_files(manifest).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert all(r.ids == encoded[r.doc_id] for r in rows[1:])
    ends = np.cumsum([0, *[r.n_tokens for r in rows]])
    assert [r.start for r in rows] == ends[:-1].tolist()
    single = token_files.read_documents(manifest, [6, 99, 3, 0]).collect()
    assert sorted((r.doc_id, np.array(r.ids, "<u4").tobytes()) for r in single) == sorted(
        (r.doc_id, r.ids) for r in rows if r.doc_id in (0, 3, 6)
    )
    nothing = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_path())
    assert token_files.read_token_files(nothing).count() == 0


@pytest.mark.parametrize("values", [[], [5], [-3, -3, 0, 1 << 40], np.cumsum(np.arange(3000) % 50 * 9).tolist()])
def test_boundary_code_selects_and_decodes(values):
    code = token_files.EliasFano.encode(np.array(values, dtype=np.int64))
    assert code.entries(0, len(values)).tolist() == values
    assert all(code.entries(i, i + 300).tolist() == values[i : i + 300] for i in range(0, len(values), 97))
    assert all(list(code.find(v)) == [i for i, x in enumerate(values) if x == v] for v in [*values[::501], -1, 6])
    assert [code.select(i) for i in range(len(values))] == values
    if len(values) > 1000:
        stored = code.low.nbytes + code.high.nbytes + code.marks.nbytes
        assert 8 * stored < len(values) * (np.log2(values[-1] / len(values)) + 2.5)


def page(number: int) -> str:
    # A made-up page with all that surrounds an article.
    return f"""<html><head><title>t{number}</title><script>var x = "<p>no</p>";</script></head><body>
    <header>Site</header><nav><a href="/">Home {number}</a></nav><div class="cookie-notice">We use cookies</div>
    <div id="page"><article><h1>Title {number} &amp; more</h1><p class="slogan">Read by millions</p>
    <p>First <b>bold</b>ly  {number * 7919}<br>told<p>Second &lt;{"x" * number}&gt; part
    <form>Your name</form><ul><li>One {number}<li>Two</ul></article><section class="comments"><p>Nice!</p></section></div>
    <aside>More</aside><footer>&copy; {number}</footer>"""


def content(number: int) -> list[str]:
    # What every page says inside its article is part of the article.
    own = [f"Title {number} & more", "Read by millions", f"First boldly {number * 7919} told", f"Second <{'x' * number}> part"]
    return [*own, f"One {number}", "Two"]


def test_pages_give_their_article(spark):
    rows = [(i, "https://a.example/x", page(i), "clash") for i in range(1, 20)]
    rows += [(20, "http://b.example/", page(20), ""), (21, None, page(21), ""), (22, "not a url", None, ""), (23, None, "", ""), (24, "http://c.example", "bare < text", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    for i in range(1, 20):
        assert texts[i].split("\n\n") == content(i)
    assert texts[20].split("\n\n") == content(20) and "Nice!" not in texts[21]
    assert (texts[22], texts[23], texts[24]) == ("", "", "bare < text")
    assert page_text.extract_pages(pages.limit(0)).count() == 0


def host_texts(spark, bodies: list[str]) -> list[list[str]]:
    """The blocks of text found in made-up pages of one host, between a menu and an end."""
    html = "<html><body><nav>Home</nav>{}<footer>End</footer></body></html>"
    rows = [(i, f"https://a.example/{i}", html.format(body)) for i, body in enumerate(bodies)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text.split("\n\n") for r in found.orderBy("page_id").collect()]


def test_articles_stay_if_their_class_differs_from_page_to_page(spark):
    bodies = [f'<h1>Title {i}</h1><article class="post-{i} post"><p>Text {i}</p></article>' for i in range(8)]
    assert host_texts(spark, bodies) == [[f"Title {i}", f"Text {i}"] for i in range(8)]


def test_articles_stay_if_pages_are_copies_but_for_the_title(spark):
    bodies = [f"<h1>Title {i}</h1><article><p>The same long story.</p></article>" for i in range(8)]
    assert host_texts(spark, bodies) == [[f"Title {i}", "The same long story."] for i in range(8)]


def test_pages_unlike_the_others_of_their_host_stay_whole(spark):
    bodies = [f"<section><p>Text {i}</p></section>" for i in range(40)]
    for i in range(0, 40, 10):
        bodies[i] += f"<div>Between {i}</div><section><p>More {i}</p></section>"
    texts = host_texts(spark, bodies)
    assert texts == [[f"Text {i}", *([f"Between {i}", f"More {i}"] if i % 10 == 0 else [])] for i in range(40)]


def test_titles_and_leads_beside_long_texts_stay(spark):
    long = [" ".join([f"text {i}"] * 200) for i in range(8)]
    bodies = [
        f'<article><h1>Title {i}</h1><p class="lead">Lead {i}</p><div class="entry-content"><p>{long[i]}</p></div></article>'
        for i in range(8)
    ]
    assert host_texts(spark, bodies) == [[f"Title {i}", f"Lead {i}", long[i]] for i in range(8)]


@pytest.mark.parametrize(
    "around",
    [
        '<div class="has-sidebar"><article>{}</article><div class="sidebar">Aside</div></div>',
        '<div id="page" class="layout no-sidebar"><div>{}</div><div class="sidebar">Aside</div></div>',
        '<form id="all" role="form"><div>{}</div><label>Aside</label><form class="search">Aside</form></form>',
        '<main><h1></h1>{}</main><ol class="comments"><li><article class="comment">' + "Aside " * 99 + "</article></ol>",
    ],
)
def test_words_and_forms_around_an_article_do_not_hide_it(around):
    # Made-up pages.
    article = '<h2 id="related-work">Related work</h2><p>What others found.</p><h2 id="social-effects">Effects</h2>'
    assert page_text.main_text(around.format(article)) == "Related work\n\nWhat others found.\n\nEffects"


def test_asides_never_make_up_most_of_a_page():
    # Made-up pages: each paragraph in a widget, alone and in an article beside another one.
    widgets = "".join(f'<div class="site-widget"><p>Part {i}</p></div>' for i in range(5))
    parts = [f"Part {i}" for i in range(5)]
    assert page_text.main_text(f"{widgets}<p>End</p>").split("\n\n") == [*parts, "End"]
    assert page_text.main_text(f"<article>{widgets}</article><article>More</article>").split("\n\n") == [*parts, "More"]
    share = '<article><p>A text of some length.</p><div class="share">Share</div></article>'
    assert page_text.main_text(f'{share}<div class="comments">{"Nice! " * 50}</div>') == "A text of some length."


def test_menus_with_neutral_names_go(spark):
    # Made-up pages whose markup says nothing: a menu, a slogan and an end around a text.
    bodies = [
        '<div class="x1"><a href="/">Start</a> <a href="/b">Books</a></div><div class="x2"><p>Read by millions</p></div>'
        f'<div class="x3"><h1>Title {i}</h1><h2>Ingredients</h2><p>{i} eggs and {i * 7} spoons of sugar</p><h2>Method</h2>'
        f'<p>Stir for {i + 3} minutes.</p></div><div class="x4"><h3>Contact</h3><p>Write to us</p></div>'
        for i in range(9)
    ]
    want = [[f"Title {i}", "Ingredients", f"{i} eggs and {i * 7} spoons of sugar", "Method", f"Stir for {i + 3} minutes."] for i in range(9)]
    assert host_texts(spark, bodies) == want
    assert host_texts(spark, bodies[:2]) == want[:2]


def test_other_pages_settle_what_an_element_is(spark):
    # Made-up pages with a long box of changing adverts. On the last page it holds more than the short text.
    bodies = [f"<p>{f'Text {i}. ' * (200 if i < 8 else 1)}</p><div class=\"promo\">{f'Buy {i}! ' * 20}</div>" for i in range(9)]
    assert host_texts(spark, bodies) == [[f"Text {i}. ".strip() if i == 8 else (f"Text {i}. " * 200).strip()] for i in range(9)]


@pytest.mark.parametrize(
    "html,text",
    [
        ("<p>a</p><![foo[ x ]]><p>b</p>", "a\n\nb"),
        ("<p>a</p><![if !IE]><p>b</p><![endif]>", "a\n\nb"),
        ("<p>a</p><![CDATA[ x", "a"),
        ("<p>a</p><!-- x <p>b", "a"),
        ("<p>a</p><!-- x --><p>b</p><!doctype ><!x>", "a\n\nb"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>end", "deep\n\nend"),
        ("<p>&#0;&#x110000;&bogus; &lt;<<a<p", None),
        ("</p></div><table><tr><td>1<td>2", "1\n\n2"),
    ],
)
def test_odd_pages(spark, html, text):
    found = page_text.main_text(html, page_text.learn_wrapper([html, html + " ", "<p>other</p>"]))
    assert text is None or found == text


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0, None] * 8), (None, [1.0] * 16), (9400, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in permutation_index.nearest_neighbours(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, ids in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10].tolist()
        hits += len(set(best) & set(ids))
        if query % 3 == 0:
            assert ids == best
    assert hits >= 0.9 * 10 * len(found)
    few = permutation_index.nearest_neighbours(df.where("vec_id < 4"), df.where("vec_id < 4"))
    assert few.count() == 12
    assert permutation_index.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_pivots_are_spread_over_a_group_of_near_copies(spark):
    rng = np.random.default_rng(5)
    common = rng.normal(size=8)
    rows = [(i, (common + rng.normal(size=8) / 1000 if i % 2 else rng.normal(size=8)).tolist()) for i in range(200)]
    df = spark.createDataFrame([*rows, (200, [1.0, 2.0])], "vec_id long, embedding array<float>")
    pivots = permutation_index.choose_pivots(df, 40)
    assert pivots.shape == (40, 8)
    assert (np.abs(pivots - common).max(axis=1) < 0.01).sum() <= 1
