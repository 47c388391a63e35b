"""Secret spans against Python's own regular expressions.  All credentials are made up."""

import hashlib
import random
import re

from tessera.llm import secret_scan

BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
ACCESS = "AKIA" + "MADEUPFORTEST234"
KEY = "madeUp/Key+" + "x7" * 14 + "Z"


def direct(text):
    text = text or ""
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, fits)) in enumerate(BASE.items())
             for m in re.finditer(pattern, text) if fits(m)]
    weak = [(m.start(), 3 + rank, kind, m.end()) for rank, kind in enumerate(["key", "endpoint"])
            for m in re.finditer(secret_scan.PATTERNS[kind], text)]
    return sorted(found + [w for w in weak if any(
        f[2] in secret_scan.COMPLETED_BY[w[2]] and abs(f[0] - w[0]) <= secret_scan.SCOPE for f in found)])


def texts():
    rng = random.Random(8)
    parts = ["password=", "Token : '", "api_key\"=", "APIKEY = ", "secret:ab", "token=secret=abcdefgh", "token=abc: token: abcdefg", ACCESS,
             ACCESS + "AKIA", "AKIAAKIA", "0123456789abcdef" * 2, "abcdef0123456789abcdef0", KEY, "https://db.example.com/x?token=abcdef",
             "s3://bucket/é", "é", "𝔘", " ", "\n", " ", "word " * 30, "hunter2hunter2", "K" * 5]
    made = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    return [None, "", KEY, KEY + " " * 380 + ACCESS, ACCESS + " " * 379 + " " + KEY, ACCESS + " " * 381 + KEY,
            "é" * 50_000 + f" password='{KEY}' https://x.example", "token=abcdef " * 2000, *made]


def test_spans_match_direct_search(spark):
    assert len(ACCESS) == 20 and len(KEY) == 40
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(2, KEY, "x"), (None, ACCESS + " " + KEY, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secret_scan.found_spans(docs).collect()]
    assert sorted(found, key=str) == sorted(((i, direct(t)) for i, t, _ in rows), key=str)
    assert secret_scan.found_spans(docs.limit(0)).count() == 0


def test_secret_key_right_after_an_equals_sign(spark):
    """Lines of a settings file, with made-up credentials."""
    for name in ("aws_secret_access_key", "AWS_SECRET_ACCESS_KEY"):
        text = f"AWS_ACCESS_KEY_ID={ACCESS}\n{name}={KEY}\n"
        docs = spark.createDataFrame([(1, text), (2, f"{name}={KEY}")], "doc_id long, text string")
        linked, alone = secret_scan.found_spans(docs).orderBy("doc_id").collect()
        assert [(s.kind, text[s.start:s.end]) for s in linked.spans] == [("access", ACCESS), ("key", KEY)] and alone.spans == []


def test_digest_of_the_strong_spans(spark, tmp_path):
    text = f"see {ACCESS} and {KEY} password=abcdefg"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    with_secret, without = secret_scan.secret_scan_job(spark, str(tmp_path)).orderBy("doc_id").collect()
    strong = f"access:4:24,assign:{text.index('password')}:{len(text)}"
    assert with_secret.asDict() == {
        "doc_id": 1, "n_assign": 1, "n_access": 1, "n_hex": 0, "base_sha256": hashlib.sha256(strong.encode()).hexdigest(),
        "spans": strong.replace(",", ",key:29:69,")}
    assert (without.base_sha256, without.spans) == (hashlib.sha256(b"").hexdigest(), "")
