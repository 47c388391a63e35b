"""Token alignment against a plain version that compares all tokens of whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def intervals(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def plain(texts, files):
    """Numbers and digest of every text, from its whole text at once."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    codes = token_alignment.byte_of_character()
    found = []
    for text in texts:
        spelled = b" " + (text or "").encode()
        at = [(i, bytes(codes[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        bt = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text or ""))]
        if not text or b"".join(x for _, x in at) != spelled or b"".join(x for _, x in bt) != spelled:
            found.append(None)
            continue
        at, bt = list(intervals(at)), list(intervals(bt))
        links = [(i, k) for i, s, e in at for k, u, v in bt if max(s, u) < min(e, v)]
        cuts = [0, *sorted({e for *_, e in at} & {e for *_, e in bt})]
        groups = ";".join(",".join(str(i) for i, s, _ in at if x <= s < y) + "|" + ",".join(str(i) for i, s, _ in bt if x <= s < y)
                          for x, y in zip(cuts, cuts[1:]))
        found.append((len(at), len(bt), len(cuts) - 1, links, hashlib.sha256(groups.encode()).hexdigest()))
    counts = Counter(link for x in found if x for link in x[3])
    most = {}
    for (_, k), n in counts.items():
        most[k] = max(most.get(k, 0), n)
    return [(*x[:3], len(x[3]), sum(counts[i, k] == most[k] for i, k in x[3]), sum(counts[link] for link in x[3]), x[4])
            if x else (0, 0, 0, 0, 0, 0, "") for x in found]


def odd_texts():
    rng = random.Random(5)
    letters = "ab ea  \n\t'1é漢😀 　.-_<|>"
    return [None, "", " ", "  two  spaces ", "<|endoftext|> and <s> and <0x41>", "a▁b", "a ▁ b", "naïve café 漢字 😀 е́", "tab\tand\nline \n end\r\n",
            "x" * 500, "it's we'll \x00 \x1c y", "can not", "can not", " lead", "trail ", "a \u0085 b  c",
            *("".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))) for _ in range(150))]


def test_equals_the_plain_version(spark, files):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, batch string").repartition(3)
    found = {r.doc_id or 0: tuple(r)[1:] for r in token_alignment.align(docs, *files).collect()}
    expected = plain(texts, files)
    assert [found[i] for i in range(len(texts))] == expected
    assert expected[2][0] > 0 and expected[5][0] == 0


def test_long_text_repeats_and_a_table_without_tokens(spark, files):
    text = "the same words again and " * 40_000
    docs = spark.createDataFrame([(1, text), (1, text), (2, "the")], "doc_id long, text string")
    rows = token_alignment.align(docs, *files).collect()
    one = plain(["the same words again and " * 2], files)[0]
    long = [r for r in rows if r.doc_id == 1]
    assert long[0] == long[1] and long[0].n_b > 190_000 and one[0] > 0
    assert [r.n_a for r in rows if r.doc_id == 2] == [1]
    for nothing in ([], [(1, None), (2, "▁")]):
        rows = token_alignment.align(spark.createDataFrame(nothing, "doc_id long, text string"), *files).collect()
        assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * len(nothing)
