import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import main_text, search, toxicity
from reviewlens.llm.labelled_pages import LABELLED_PAGES, made_up_page


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_VECTORS", 40)
    pick = random.Random(1)
    vectors = [(i, [pick.randint(-900, 900) for _ in range(16)]) for i in range(150)]
    vectors += [(150 + i, vectors[i][1]) for i in range(12)] + [(170, [5, 5]), (171, []), (180, [0] * 16)]
    odd = [(190, None), (191, [None, 1]), (None, [1, 2])]
    table = spark.createDataFrame(vectors + vectors[:3] + odd, "vec_id long, weights array<long>")
    found = {}
    for r in search.top_k(table, F.col("vec_id") % 10 == 0, k=7).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for query_id, query in vectors:
        if query_id % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id)
            assert found.pop(query_id) == {n + 1: (i, -s) for n, (s, i) in enumerate(scores[:7])}
    assert not found


def test_top_k_of_few_and_none(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in search.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert search.top_k(table.where("false"), F.col("vec_id") == 0).count() == 0


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up posts; "grumpf" and its inflected forms stand for insults."""
    pick = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        text = pick.choices(words, k=pick.randint(5, 80))
        if toxic:
            text += [f"grumpf{pick.choice(['en', 'ish', 'er', 'los'])}"] * pick.randint(1, 3)
            pick.shuffle(text)
        rows.append((i, " ".join(text), i, "x"))
        labels.append((i, int(toxic)))
    rows += [(1000, None, 0, None), (1001, "", 0, None), (1002, "fresh " * 50_000 + "grumpfend", 0, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score int, carried string"),
            spark.createDataFrame(labels + [(5000, None), (0, 1)], "doc_id long, toxic int"))


def test_toxicity_of_held_out_posts(posts):
    documents, labels = posts
    model = toxicity.train(documents, labels)
    scored = toxicity.with_score(documents.select("doc_id", "text"), model).join(labels.distinct(), "doc_id", "left")
    for r in scored.withColumn("held", toxicity.fold(5) == 0).collect():
        assert 0 <= r.score <= 1
        if r.held and r.toxic is not None or r.doc_id >= 1000:
            assert (r.score >= 0.5) == (r.toxic == 1 or r.doc_id == 1002)
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(900) if i % 6} | {1000, 1001}


def test_words_that_are_toxic_only_together():
    """Made-up posts; "vixly" and "morban" are as often toxic as other words, unless side by side."""
    pick, known, texts, labels = random.Random(4), toxicity._WordTerms(), [], []
    for i in range(4000):
        text, kind = pick.choices([f"word{n}" for n in range(300)], k=pick.randint(5, 60)), i % 40
        text += {0: ["vixly", "morban"], 1: ["grumpf"], 2: ["grumpf"], 3: ["grumpf"]}.get(
            kind, ["vixly"] if kind < 14 else ["morban"] if kind < 24 else [])
        texts.append(toxicity.hashed_terms(" ".join(text), known))
        labels.append(int(kind < 4))
    model = toxicity.fit(texts[:3000], labels[:3000])
    right = [(toxicity.score(model, terms) >= 0.5) == label for terms, label in zip(texts[3000:], labels[3000:])]
    assert sum(right) >= 995


def test_without_labels_nothing_is_toxic(posts):
    documents, labels = posts
    assert toxicity.drop_toxic(documents, labels.where("false")).count() == documents.count()
    assert toxicity.drop_toxic(documents.where("false"), labels).count() == 0


def test_main_text_of_labelled_pages():
    for held_out, (html, blocks) in enumerate(LABELLED_PAGES):
        assert main_text.main_text(html, main_text.default_weights()) == "\n".join(blocks), held_out


@pytest.mark.parametrize("holder", ["<article>", "<main>", '<div class="content">'])
def test_main_text_goes_on_after_long_parts_inside_it(holder):
    advert = f"<div class='ad'><p>{'buy ' * 40}</p><ul>{'<li><a href=/buy>Offer</a></li>' * 20}</ul></div>"
    form = f"<form><p>{'subscribe ' * 40}</p><input name=mail><button>Send</button></form>"
    html = (f"<nav><a href='/'>Home</a></nav>{holder}<h1>Five words of a headline</h1>{advert}<p>{'body ' * 30}</p>"
            f"{form}{advert}<p>The last words.</p></{holder[1:].split()[0].strip('>')}><footer>End</footer>")
    assert main_text.main_text(html, main_text.default_weights()).split("\n") == [
        "Five words of a headline", ("body " * 30).strip(), "The last words."]


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ('<div class="post no-comments">', "</div>"),
    ('<div class="content-sidebar-wrap"><article>', "</article></div>"),
    ('<div class="sidebar"><article>', "</article></div>"), ('<main><div id="comments"><article>', "</article></div></main>"),
    ('<form id="page"><main>', "</main></form>")])
def test_main_text_in_wrappers_that_mention_a_part(start, end):
    comments = "<section class='site-comments'><article><p>Nice</p></article></section>"
    html = f"<nav><a href='/'>Home</a></nav>{start}<h1>Title</h1><p>{'body ' * 30}</p>{end}{comments}"
    assert main_text.main_text(html, main_text.default_weights()) == "Title\n" + ("body " * 30).strip()


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>A</h1><p>One &amp; two&nbsp; three<br>four<p>2 < 3 &lt;b&gt;"
    pages = {
        1: (f"<nav><a href='/'>Home</a></nav>{article}</article><footer>End</footer>", "A\nOne & two three\nfour\n2 < 3 <b>"),
        2: (article + "</art", "A\nOne & two three\nfour\n2 < 3 <b>"), 3: (None, ""), 4: ("", ""),
        5: ("<nav>Home</nav>", ""), 6: ("Just words", "Just words"),
        7: (f"<script>var a='<p>no</p>';</script><main><p>{'long ' * 50_000}</p>"
            "<div class='reader-comments'><p>Nice</p></div></main>", ("long " * 50_000).strip()),
        8: ('<p title="a > b">Yes</p><!-- <p>no</p> --><p hidden>no</p>', "Yes")}
    table = spark.createDataFrame([(i, "u", html, "x") for i, (html, _) in pages.items()],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert found == {i: text for i, (_, text) in pages.items()}
    assert main_text.extract_main_text(table.where("false")).count() == 0


def test_main_text_of_held_out_pages():
    pick = random.Random(123)
    pages = [made_up_page(pick) for _ in range(400)]
    right = sum(main_text.main_text(html, main_text.default_weights()) == "\n".join(main) for html, main in pages)
    assert right >= 0.9 * len(pages)


@pytest.mark.parametrize("name", ["google-ad", "ad-728x90", "comment-thread", "fb-comments", "left-sidebar", "cookie-message"])
@pytest.mark.parametrize("inside", [True, False])
def test_parts_with_names_of_many_kinds_are_left_out(name, inside):
    part = f"<div class='{name}'><p>{'other words ' * 12}</p></div>"
    links = "<h3>More</h3><ul><li><a href='/1'>Five soups for cold days</a></li><li><a href='/2'>Salads</a></li></ul>"
    html = (f"<nav><a href='/'>Home</a></nav>{part}<article><h1>The title of it</h1><p>{'body ' * 30}</p>{part * inside}"
            f"<p>It ends here.</p></article>{part}{links}<footer>End</footer>")
    assert main_text.main_text(html, main_text.default_weights()).split("\n") == [
        "The title of it", ("body " * 30).strip(), "It ends here."]
