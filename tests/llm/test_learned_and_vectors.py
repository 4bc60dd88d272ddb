"""Quality classifier, URL filter and neighbours against known answers."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm.neighbours import nearest
from ridgeline.llm.quality import describe, learn_quality, score_quality
from ridgeline.llm.url_filter import RULES, judge_urls, path_templates


def test_classifier_tells_prose_from_symbols(spark, docs_of):
    rng = random.Random(4)
    prose = [" ".join(rng.choices(["tree", "river", "walks", "under", "light"], k=40)) for _ in range(200)]
    junk = [" ".join(w + "$$$" for w in text.split()) for text in prose]  # made-up spam
    docs = docs_of([*prose, *junk, None, ""])
    labels = docs.where("doc_id < 400 and doc_id % 4 > 0").select(
        "doc_id", (F.col("doc_id") < 200).cast("int").alias("label"))
    model = learn_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i < 200) for i in range(0, 400, 4))
    assert len(scores) == 402 and 0 <= scores[400] <= 1 and scores[400] == scores[401]
    untaught = learn_quality(docs, labels.limit(0))
    assert score_quality(docs.limit(3), untaught).select("score").distinct().count() == 1


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "ftp://x.com/": ("x.com", "/", "com/", "allow"),
        "http://x.com#top": ("x.com", "", None, None),
        "https://b.net/fr/2#a": ("b.net", "/fr/2", "net/fr/", "block"),
        "https://xcom/en/": ("xcom", "/en/", None, None),
        "no scheme": ("", "", None, None),
    }
    pages = spark.createDataFrame(
        [(i, u, "clash") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict or verdict is None
    assert rows[7]["host"] == "" and all(r["verdict"] in ("allow", "block") for r in rows.values())


def templates_by_recursion(paths, done=()):
    """Template of each path (a tuple of segments still to judge -> pages), node by node."""
    children = {}
    for rest, pages in paths:
        children.setdefault(rest[0], []).append((rest, pages))
    varies = len(children) >= 8 and sum(n for _, n in paths) < 3 * len(children)
    out = {}
    for group in [paths] if varies else children.values():
        step = "*" if varies else group[0][0][0]
        for rest, _ in group:
            if len(rest) == 1:
                out.setdefault(rest, []).append((*done, step))
        deeper = {}
        for rest, pages in group:
            if len(rest) > 1:
                deeper.setdefault(rest[1:], []).append((rest, pages))
        below = templates_by_recursion([(r, n) for r, g in deeper.items() for _, n in g], (*done, step)) if deeper else {}
        for rest, found in below.items():
            for whole, _ in deeper[rest]:
                out.setdefault(whole, []).extend(found[:1])
    return out


def test_templates_generalise_every_varying_segment(spark):
    rng = random.Random(6)
    name = lambda: "".join(rng.choices("abcdefghij", k=5))
    shapes = {("user", name(), name()): 1 for _ in range(300)}
    shapes |= {("shop", rng.choice("xyz"), name(), "view", "full"): 2 for _ in range(60)}
    shapes |= {("doc", "a", "b", "c", str(k)): 9 for k in range(20)}
    shapes |= {(*["deep"] * 900, k): 5 for k in "pq"} | {("",): 4, ("user",): 2, ("user", ""): 1}
    table = spark.createDataFrame(
        [("h", "/".join(s), n) for s, n in shapes.items()], "host string, shape string, pages long")
    got = {tuple(r["shape"].split("/")): r["template"] for r in path_templates(table, 8, 3.0).collect()}
    assert got.keys() == shapes.keys()
    assert {t for s, t in got.items() if s[0] == "user" and len(s) == 3} == {"user/*/*"}
    expected = {s: t for s, (t, *_) in templates_by_recursion(list(shapes.items())).items()}
    assert got == {s: "/".join(t) for s, t in expected.items()}


def test_verdicts_of_odd_pages(spark):
    urls = ["http://h.org/" + "x" * 100_000, "http://h.org/" + "a/" * 3000, None, "", "://", "http:///", "http://h.org/1"]
    pages = spark.createDataFrame([(i % 7, u) for i, u in enumerate(urls * 2)], "page_id long, url string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 14 and len(set(rows)) == 7 and all(r["verdict"] == "allow" for r in rows)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:160] = vectors[100]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, "vec_id % 20 = 0", k=10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -9
        want = np.lexsort((np.arange(400), -score.round(12)))[:10]
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found["score"], score[found["vec_id"]])
        hits += len(set(want) & set(found["vec_id"]))
    assert got["query_id"].nunique() == 20 and hits >= 0.9 * 200
    assert nearest(table.limit(0), "true").count() == 0


def test_quality_statistics_know_all_scripts_and_take_linear_time():
    symbols = {t: describe(t, 9.0)[2][3] for t in ("Сегодня хорошая погода", "आज मौसम बहुत अच्छा है", "今日は天気がいい", "=== *** ###")}
    assert list(symbols.values())[:3] == [0, 0, 0] and symbols["=== *** ###"] > 0.8
    start = time.monotonic()
    describe("=" * 1_000_000 + "a", 9.0)
    assert time.monotonic() - start < 5
    assert describe("a== b, c$ ½ d*", 9.0)[2][10] == 3 / 5


def test_small_tables_and_ties_are_complete(spark):
    rng = np.random.default_rng(9)
    for size in (1, 2, 10, 21, 41):
        vectors = rng.normal(size=(size, 8))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        counts = nearest(table, "vec_id % 20 = 0").groupBy("query_id").count().collect()
        assert len(counts) == (len(range(0, size, 20)) if size > 1 else 0)
        assert all(r["count"] == min(20, size - 1) for r in counts)
    # Different vectors at the same angle to the query: the smaller ids win.
    tied = [[1.0, 0.0, 0.0]] + [[0.6, 0.8 * np.cos(a), 0.8 * np.sin(a)] for a in np.linspace(0, 6, 40)]
    tied = spark.createDataFrame([(i, [round(c, 15) for c in map(float, v)]) for i, v in enumerate(tied)], "vec_id long, embedding array<double>")
    got = nearest(tied, "vec_id = 0", k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5] and {r["score"] for r in got} == {0.6}
