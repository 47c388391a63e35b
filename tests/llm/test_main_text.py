"""Main text of made-up pages."""

import random

from tessera.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href="/">{menu}</a></li></ul></nav><!-- ad --><div class="ad">{menu} now</div>
<article><h1>Title&nbsp;{i}</h1><p>Share this article</p><p><b>First &amp; {text}.<br><p>{text}  é\n {more}</p></article>
<div class="user-comments"><p>Nice!</p></div><footer>&copy; us</footer></body></html>"""


def test_blocks_and_elements():
    page = PAGE.format(i=1, menu="Home", text="one", more="<i>i</i>n<div id='cookie-notice'>We use <p>cookies</div> end")
    assert main_text.extract(page) == "Title 1 Share this article First & one. one é in end"
    assert main_text.extract("<p>No <b>art</b>icle &lt;b&gt;<p>here<form>x</form><aside>y</aside></div>!") == "No article <b> here !"
    for html, text in {"": "", "<": "<", "<nav>only": "", "plain": "plain", "<article><header><h1>H</h1></header>x</article><header>y</header>": "H x",
                       "<ul><li>a<li>b<ul><li>c</ul></ul>": "a b c", "<p>a</p>" * 300: " ".join("a" * 300),
                       "<div>" * 3000 + "deep" + "</div>" * 3000 + "end": "deep end"}.items():
        assert main_text.extract(html) == text
        assert main_text.extract(html, html, (99_999,)) == text


def test_page_layouts_and_broken_markup():
    page = PAGE.format(i=1, menu="Home", text="one", more="end")
    text = main_text.extract(page)
    for changed in (page.replace("<body>", '<body class="no-sidebar comments-open">'), page.replace("<body>", '<body><div class="with-sidebar">'),
                    page.replace("<body>", "<body><form action='/'>").replace("</body>", "</form></body>"), "<![if !IE]>" + page + "<![endif]>"):
        assert main_text.extract(changed) == text
    assert main_text.extract(page.replace("end</p>", "end</p><form><label>Mail</label><p>Join us</p></form>")) == text
    assert main_text.extract("a<![foo[x]]>b") == "ab"
    rng = random.Random(3)
    marks = ["<", ">", "!", "[", "]", "<!", "<![", "]]>", "<!--", "-->", "&", "&#", "&#x110000;", ";", "</", "/>", "<p", " a='", '"', "<script>", "<form>", "x", " ", "<?", "<!DOCTYPE", "</form>"]
    for _ in range(3000):
        main_text.extract("".join(rng.choices(marks, k=rng.randrange(1, 12))))


def test_alignment_matches_texts_in_order():
    a, b = main_text._Tree("<div><p>x</p><p>y</p></div>"), main_text._Tree("<div><p>new</p><p>x</p><ul><li>y</ul><p>z</p></div>")
    assert sorted((x.text, y.text) for x, y in main_text.aligned(a.root, b.root)) == [("x", "x"), ("y", "z")]


def test_copies_of_one_page_keep_their_text(spark):
    page = PAGE.format(i=1, menu="Home", text="one", more="end")
    pages = spark.createDataFrame([(i, f"http://copies.example/{i}", page) for i in range(12)], "page_id long, url string, html string")
    assert {r.text for r in main_text.main_text(pages).collect()} == {main_text.extract(page)}


def test_constant_texts_of_a_host_are_removed(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10**6)}"
    made = [(i, f"http://Host.example/{i}", PAGE.format(i=i, menu=word(), text=word(), more=" ".join(word() for _ in range(i % 7)))) for i in range(30)]
    made += [(100, "http://small.example/", made[0][2]), (101, None, made[1][2]), (102, "http://host.example/x", None), (103, "http://host.example/", ""), (None, "http://host.example/", made[2][2])]
    pages = spark.createDataFrame([(*row, "clash") for row in made], "page_id long, url string, html string, text string").repartition(4)
    found = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert len(found) == len(made) and found[102] == found[103] == ""
    assert "Share this article" in found[100]
    assert found[0].startswith("Title 0 First & w") and found[None] == found[2]
    assert not any("Share" in found[i] or "Nice" in found[i] or "us" in found[i] for i in range(30))
    assert main_text.main_text(pages.limit(0)).count() == 0
