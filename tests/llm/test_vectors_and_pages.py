"""Vector searches against brute force, and page texts; vectors and pages are made up for the tests."""

import time

import numpy as np

from paddock.llm import collisions, topk, wrappers


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")


def sample(n):
    vectors = np.random.default_rng(2).standard_normal((n, 12)).astype(np.float32).tolist()
    vectors[3], vectors[4], vectors[5], vectors[6] = None, [float("nan")] * 12, [0.0] * 12, [None] * 12
    vectors[21] = vectors[22] = vectors[20]
    return vectors


def test_products_are_exact(spark, monkeypatch):
    vectors = sample(700)
    rows = topk.top_products(embeddings(spark, vectors), every=10, k=5).collect()
    whole = {i: np.floor(256 * np.array(v, dtype=float)).astype(int) for i, v in enumerate(vectors) if i not in (3, 4, 6)}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_neighbours_reach_their_recall(spark):
    vectors = sample(1500)
    rows = collisions.nearest_neighbours(embeddings(spark, vectors), every=30, k=10).collect()
    some = {i: np.array(v, dtype=float) for i, v in enumerate(vectors) if i not in (3, 4, 5, 6)}
    hits = total = 0
    for q in (i for i in some if i % 30 == 0):
        best = sorted((float(np.sqrt(((some[q] - v) ** 2).sum())), i) for i, v in some.items() if i != q)[:10]
        found = [r for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q]
        assert [r["rank"] for r in found] == list(range(1, 11))
        hits, total = hits + len({i for _, i in best} & {r.vec_id for r in found}), total + 10
    assert hits >= 0.9 * total


def test_few_or_no_vectors(spark):
    three = embeddings(spark, [[1, 0], [0, 1], [1, 1]])
    assert [(r.query_id, r.vec_id) for r in collisions.nearest_neighbours(three, 10, 10).collect()] == [(0, 2), (0, 1)]
    assert topk.top_products(three.limit(0), 10, 5).count() == 0


def page(body):
    return f"<html><head><title>t</title></head><body>{body}</body></html>"


def test_template_places_are_dropped_where_nothing_is_marked(spark):
    pages = [(i, f"http://h.example/{i}", page(f"<div><p>Daily News</p></div><div><h1>Story {i}</h1><p>Body {i} &amp; more</p></div><div>All rights reserved</div>"), "x") for i in range(12)]
    pages += [(50, "http://other.example/", page("<p>Alone</p>"), "x"), (51, None, None, "x"), (52, "http://h.example/e", "", "x")]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()}
    assert found == {i: f"Story {i}\n\nBody {i} & more" for i in range(12)} | {50: "Alone", 51: "", 52: ""}


def test_marked_article_keeps_all_but_its_furniture():
    html = page("<header>Site</header><nav>Menu</nav><article><header><h1>A\n b</h1></header><p><b>One<br>two<p>three<div class='ad'>buy</div>"
                "<ul><li>x<li>y</ul><form>mail</form><div id=comments><p>first!</div><p>1 < 2</article><footer>f</footer><script>'</p>'</script>")
    assert wrappers.main_text(wrappers.parse(html)) == "A b\n\nOne two\n\nthree\n\nx\n\ny\n\n1 < 2"


def test_purpose_words_count_only_as_whole_names():
    def read(body):
        return wrappers.main_text(wrappers.parse(page(body)))

    for name in ("class='content no-sidebar'", "id=page-with-nav", "class='has-ads two_columns'"):
        assert read(f"<div {name}><p>Kept</p></div>") == read(f"<div {name}><article>Kept</article></div>") == "Kept"
    for name in ("class='box site-footer'", "id=ad-3", "role=navigation", "class=sidebar-left"):
        assert read(f"<div {name}>Gone</div><p>Kept</p>") == "Kept"


def test_furniture_never_swallows_the_article():
    def read(body):
        return wrappers.main_text(wrappers.parse(page(body)))

    for tag in ("article", "main"):
        for around in ("div class=widget", "div id=sidebar", "form action=x"):
            assert read(f"<{around}><p>Links</p><{tag}>Kept<div class=ad>buy</div></{tag}></{around.split()[0]}>") == "Kept"
    comments = "<div id=comments><article>first!</article></div>"
    assert read(f"<article>Kept</article>{comments}") == "Kept"
    assert read(f"<p>Kept</p>{comments}") == "Kept"


def test_comments_and_notices_are_no_content():
    def read(body):
        return wrappers.main_text(wrappers.parse(page(body)))

    assert read("<main><p>Kept</p><article class=comment>first!</article></main>") == "Kept"
    for name in ("class=entry-comments", "id=comment-list", "class=cookie-banner-text", "class=social-share-buttons"):
        assert read(f"<p>Kept</p><div {name}><p>Gone</p></div>") == "Kept"


def test_deep_and_long_pages_take_no_longer_than_their_size(spark):
    deep = page("<div>" * 100_000 + "<p>Kept</p>" + "</div>" * 100_000 + "<p>End</p>")
    tables = [page("<table>" + "".join(f"<tr><td>{i}</td><td>{k * i}</td></tr>" for k in range(5000)) + "</table>") for i in (1, 2)]
    assert wrappers.main_text(wrappers.parse(deep)) == "Kept\n\nEnd"
    start = time.monotonic()
    trees = [wrappers.parse(deep), *map(wrappers.parse, tables)]
    assert wrappers.match_trees(trees[0], trees[0])[1] and len(wrappers.match_trees(*trees[1:])[1]) == 10_000
    assert time.monotonic() - start < 20
    rows = spark.createDataFrame([(1, "http://h.example/1", deep), (1, "http://h.example/1", deep), (2, "http://h.example/2", tables[0])], "page_id long, url string, html string")
    assert sorted(len(r.text) for r in wrappers.extract_pages(rows).collect())[:2] == [9, 9]
    assert wrappers.extract_pages(rows.limit(0)).count() == 0


def test_headings_that_articles_share_stay(spark):
    pages = [(i, f"http://h.example/{i}", page(f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p></article>")) for i in range(12)]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Dish {i}\n\nIngredients\n\n{i} eggs" for i in range(12)}


def test_copies_of_a_page_do_not_make_it_template(spark):
    story = "<p>Rain fell on the hills all night.</p><p>By noon the river had left its bed.</p><p>Nobody was hurt, the mayor said.</p>"
    top, end = "<div><p>Daily News</p></div>", "<div>All rights reserved</div>"
    kept = "Rain fell on the hills all night.\n\nBy noon the river had left its bed.\n\nNobody was hurt, the mayor said."
    short = [page(f"{top}<div>{story}</div><div class=ad>Buy {i}</div>{end}") for i in range(12)]
    other = [page(f"{top}<div><p>{'A longer story of its own. ' * 9}{i}</p></div>{end}") for i in range(8)]
    copies = [page(f"<div>{story}</div><div>Buy {i}</div>") for i in range(12)]
    pages = [(i, f"http://{host}.example/{i}", html) for host, own in (("mixed", short + other), ("copied", copies)) for i, html in enumerate(own)]
    found = [(r.url, r.page_id, r.text) for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()]
    assert {t for u, i, t in found if "mixed" in u and i < 12} == {kept}
    assert all(t.startswith("A longer") and t.endswith(f" {i - 12}") for u, i, t in found if "mixed" in u and i >= 12)
    assert all(t == f"{kept}\n\nBuy {i}" for u, i, t in found if "copied" in u)


def test_template_places_are_dropped_inside_articles(spark):
    pages = [(i, f"http://h.example/{i}", page(f"<nav>Menu</nav><article><p>Follow us</p><div><h1>Story {i}</h1><p>Body {i} of many</p></div></article>")) for i in range(12)]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\n\nBody {i} of many" for i in range(12)}


def test_long_lists_are_matched_like_short_ones(monkeypatch):
    from random import Random

    from paddock.llm import wrappers

    draw = Random(5)

    def page(n):
        # Made-up blocks of a few kinds.
        return wrappers.parse("".join(draw.choice(["<p>a</p>", "<div><p>b</p><p>c</p></div>", "<div><h2>d</h2></div>", "<ul><li>e<li>f</ul>"]) for _ in range(n)))

    for _ in range(60):
        a, b = page(draw.randrange(1, 25)), page(draw.randrange(1, 25))
        found = []
        for longest in (40_000, 0):
            monkeypatch.setattr(wrappers, "LONGEST", longest)
            nodes, pairs = wrappers.match_trees(a, b)
            found.append((nodes, {(id(x), id(y)) for x, y in pairs}))
        assert found[0] == found[1]
