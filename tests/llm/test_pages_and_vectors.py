"""Page texts and vector links, on rows made up for the tests."""

import numpy as np

from tickframe.llm import embedding_dedup, html_text

BODY = "A sentence of some length that fills the page. " * 6
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<ul class="menu"><li><a href="/">Home</a></li></ul><div id="cookie-notice">We use cookies</div>
<div class="post-%d body"><h2>Head &amp; tail</h2><p>%s<br>next&nbsp;<b>bo</b>ld<p>%s</div>
<div class="comments"><p>Reader says a lot. %s</p></div><form><p>Sign up</p></form><footer>&copy;</footer>"""


def test_pages_of_a_host_agree_on_the_article(spark):
    rows = [(i, f"https://a.example/{i}", PAGE % (i, BODY, "end", BODY * 3), "x") for i in range(4)]
    # On this page another box is longer, but the host's pages agree on the article.
    short = PAGE.replace("</form>", "</form><div class='box'>" + BODY * 3 + "</div>") % (7, "Short.", "end", "")
    rows += [(5, "https://a.example/5", short, "x"), (6, None, None, "x"), (7, "not a url", "", "x"), (8, "http://b.example", "plain <text", "x")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert got[1].text == f"Head & tail {BODY}next bold end"
    assert got[5].text == "Head & tail Short. next bold end"
    assert got[6].text == got[7].text == "" and got[6].n_chars == 0
    assert got[8].text.startswith("plain") and len(got) == len(rows)


def test_vector_links_match_all_pairs(spark, monkeypatch):
    # Blocks of a few rows, so that large buckets are cut into cells.
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 20)
    random = np.random.default_rng(0)
    base = random.normal(size=(60, 32))
    near = base[0] + 0.12 * random.normal(size=(60, 32))
    vectors = [*base, *near, base[1], base[1] * 2]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32]
    rows += [(200 + i, v, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    n = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= n).all() and found.sum() >= 0.9 * n.sum() and n.sum() > 1000
    assert got[60].component_id == 0 and not got[60].kept and got[2].kept and got[120].component_id == 1
    assert all(got[200 + i].n_links == 0 and got[200 + i].kept for i in range(len(odd)))
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.link_vectors(empty).count() == 0
