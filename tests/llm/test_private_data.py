"""Personal data against the plain patterns.  All addresses and numbers are made up."""

import random
import re

from tessera.llm import private_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def direct(text):
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, fits)) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text) if fits(m[0]))


def test_spans_match_the_patterns():
    rng = random.Random(6)
    parts = ["a", "x.y", "@", "@@", "b.com", "-", "%x@d.e", ".", "1", "255", "256", "001", "10.0.0.1", "4539 1488 0343 6467", "5500005555555559",
             "+1 (555) 010-9999", "+", "(", " ", "\n", "é", "𝔘", "٣", "0000000000000", "1.2.3.4.5"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert private_data.private_spans(text) == direct(text), text
    assert private_data.private_spans("a" * 300_000 + "1" * 300_000 + "@") == []


def test_words_that_disclose_a_value(spark):
    rng = random.Random(7)
    common = [f"word{chr(97 + i)}" for i in range(20)]
    words = lambda n: " ".join(rng.choice(common) for _ in range(n))
    # "Zérberus" stands near one address only; "worda" is everywhere; "Once" has too little evidence.
    rows = [(i, f"{words(5)} {'Zérberus' if i < 5 else 'Once' if i == 5 else ''} é ann@mail.example, {words(5)}", "x") for i in range(8)]
    rows += [(i, words(60), "x") for i in range(8, 60)] + [(60, None, "x"), (None, "", None), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(2)
    found = {}
    for r in private_data.found_spans(docs).collect():
        found.setdefault(r.doc_id, []).append([tuple(s) for s in r.spans])
    assert len(found) == 62 and len(found[3]) == 2
    for i, text, _ in rows[:8]:
        base = direct(text)
        telling = [(text.index("Zérberus"), 4, "word", text.index("Zérberus") + 8)] if i < 5 else []
        assert [s for s in found[i][0] if s[2] != "word" or text[s[0]:s[3]] != "é"] == sorted(base + telling)
    clean = private_data.sanitised(docs)
    assert clean.schema == docs.schema
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "[email], " in texts[1] and "[word]" in texts[1] and "Zérberus" not in texts[1] and texts[60] is None
    assert texts[9] == rows[9][1] and private_data.found_spans(docs.limit(0)).count() == 0
