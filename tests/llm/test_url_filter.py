"""URL parts, rules and the classifier on made-up URLs."""

import random

from tessera.llm import url_filter


def test_parts_and_rules(spark):
    cases = {
        "http://Shop.Example.NET/en/1?x=/de/": ("shop.example.net", "/en/1", "example.net/en/"),
        "https://a.net": ("a.net", "", None), "https://a.net/?q": ("a.net", "/", "net/"), "x://net/#/y": ("net", "/", "net/"),
        "//a.net/": ("", "", None), None: ("", "", None), "": ("", "", None), "a://b://c/d": ("b:", "//c/d", None),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None), "http://example.com/de/": ("example.com", "/de/", "example.com/de/"),
        "http://É.org/fr/\nx#": ("É.org", "/fr/\nx", "org/fr/"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, bad int")
    rows = url_filter.judged(pages, none).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(cases.values())
    assert all(r.verdict == url_filter.RULES.get(r.rule, "allow") for r in rows)
    assert url_filter.judged(pages.limit(0), none).count() == 0


def test_suffixes_count_all_labelled_urls(spark, monkeypatch):
    """A host is known by all its labelled URLs, though the trees are trained on a part of them."""
    monkeypatch.setattr(url_filter, "LABELLED", 300)
    rows = [(f"http://{'bad' if i % 2 else 'fine'}{i % 600}.example.edu/{i // 600}", i % 2) for i in range(6000)]
    labelled = spark.createDataFrame(rows, "url string, bad int")
    seen = []
    transform = url_filter.VectorAssembler.transform
    monkeypatch.setattr(url_filter.VectorAssembler, "transform", lambda self, rows: seen.append(rows) or transform(self, rows))
    pages = spark.createDataFrame([(i, f"http://bad{i}.example.edu/new") for i in range(1, 600, 2)], "page_id long, url string")
    url_filter.with_block_probability(pages, labelled)
    assert {r.suffix_count for r in seen[-1].select("suffix_count").collect()} == {10}


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    made = []
    for i in range(1200):
        bad = i % 3 == 0
        path = "".join(rng.choice("0123456789xq") for _ in range(30)) if bad else "/".join(rng.choice(["news", "garden", "tea"]) for _ in range(3))
        made.append((i, f"http://{rng.choice('abc')}.example.edu/{path}{'?id=1&s=2' if bad and i % 2 else ''}", int(bad)))
    table = spark.createDataFrame(made, "page_id long, url string, bad int")
    rows = url_filter.judged(table.where("page_id >= 800"), table.where("page_id < 800")).collect()
    truth = {i: "block" if bad else "allow" for i, _, bad in made}
    assert len(rows) == 400 and sum(r.verdict == truth[r.page_id] for r in rows) >= 380
