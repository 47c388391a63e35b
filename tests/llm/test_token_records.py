"""Record files: exact round trip, checksums and places of the records."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_records


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(2)
    return [None, "", " \n ", "It's A Test: ＦＵＬＬ width café café", "<|endoftext|> plain <|startoftext|>x", "a b c\u0085d\x1ce",
            "ΟΔΟΣ ΣΑΣ. İstanbul", "word " * 30_000, "x" * 3000, "e ́", "12345 67 8",
            *(" ".join("".join(rng.choice("aébc'-.9 Z") for _ in range(9)) for _ in range(n)) for n in (1, 7, 300))]


def test_round_trip_equals_the_tokenizer(spark, tokenizer, scratch):
    texts = odd_texts()
    rows = [(i * 7 % 13 if i else None, text, "clash") for i, text in enumerate(texts)] + [(5, "again", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    index = token_records.write_records(docs, f"file://{scratch}/records", tokenizer, end_id=2)
    found = sorted(token_records.read_records(index).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(tokenizer)
    assert plain.token_to_id("<|endoftext|>") in next(r.ids for r in found if r.doc_id == 4 * 7 % 13)
    expected = sorted((i is not None, i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    assert sorted((r.doc_id is not None, r.doc_id, r.ids) for r in found) == expected
    assert [r.doc_id for r in found] == [i for _, i, _ in expected]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    digest = {r.start: r.ids_crc32 for r in token_records.records_digest(index.orderBy(token_records.F.rand(1))).collect()}
    assert digest == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found}


def test_folder_without_a_scheme_and_long_records(spark, tokenizer, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, "word " * (i * 50 % 700)) for i in range(40)], "doc_id long, text string")
    index = token_records.write_records(docs, f"{scratch}/plain", tokenizer, end_id=2)
    assert all(r.file.startswith("file:") for r in index.collect())
    batch = pa.RecordBatch.from_pylist([r.asDict() for r in index.orderBy("start").collect()])
    monkeypatch.setattr(token_records, "READ_BYTES", 1000)
    parts = list(token_records._read_batches([batch]))
    assert len(parts) > 10 and sum(map(len, parts)) == 40
    assert [len(x) for part in parts for x in part["ids"].to_pylist()] == [i * 50 % 700 + 1 for i in range(40)]


def test_empty_table(spark, tokenizer, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_records.read_records(token_records.write_records(docs, scratch + "/none", tokenizer, end_id=2)).count() == 0


def test_checksums_match_known_values_and_a_bitwise_computation():
    def bitwise(data):
        value = 0xFFFFFFFF
        for byte in data:
            value ^= byte
            for _ in range(8):
                value = value >> 1 ^ 0x82F63B78 * (value & 1)
        value ^= 0xFFFFFFFF
        return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF

    parts = [b"", b"a", b"123456789", bytes(32), b"\xff" * 32, *(random.Random(n).randbytes(n) for n in (2, 3, 4, 5, 31, 33, 1000))]
    assert token_records.masked_crc32c(parts).tolist() == [bitwise(p) for p in parts]
    plain = (int(token_records.masked_crc32c([b"123456789"])[0]) - 0xA282EAD8) & 0xFFFFFFFF
    assert (plain >> 17 | plain << 15) & 0xFFFFFFFF == 0xE3069283


def test_changed_records_are_refused():
    data, sizes = token_records.frame([b"abcd", b""])
    records = [data[: sizes[0]], data[sizes[0] :]]
    assert token_records.unframe(records) == [b"abcd", b""]
    for place in (0, 9, 13, 18):
        changed = bytearray(records[0])
        changed[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe([bytes(changed)])
