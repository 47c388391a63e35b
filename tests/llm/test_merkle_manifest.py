"""The manifest against a plain recursive tree, and proofs of changed rows."""

import hashlib
import random

import pytest

from tessera.llm import merkle_manifest as merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for every leaf, its neighbours before and after on each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i // 3 * 3
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        at = [i // 3 for i in at]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows) -> list[tuple]:
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    built = []
    for source in sources:
        members = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        built.append((members, *tree([leaf(r) for r in members])))
    root, tops = tree([subroot for _, subroot, _ in built])
    return [(row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in proof + top)))
            for (members, subroot, proofs), top in zip(built, tops) for row, proof in zip(members, proofs)]


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def documents(sizes: dict) -> list[tuple]:
    rng = random.Random(3)
    ids = iter(rng.sample(range(-50, 10_000), sum(sizes.values())))
    return [(next(ids), source, rng.choice(["en", None]), rng.choice([None, 3]), rng.choice([None, "", "é\nb", "line\n" * 3]))
            for source, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 2, "": 1}, {"a": 82, "B": 81, "é": 3, "z": 1, None: 250}, {"one": 81 * 10 + 5, "two": 81 * 3 * 3 + 1},
    {f"s{i}": 1 for i in range(100)}, {"deep": 81 * 29 + 1}])
def test_equals_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    even = merkle.F.col("doc_id") % 2 == 0
    found = merkle.verify_documents(docs, merkle.F.replace("text", merkle.F.lit("\n"), merkle.F.lit("")), even).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected(rows))
    changed = {r[0] for r in rows if r[0] % 2 == 0 and "\n" in (r[4] or "")}
    assert {r.doc_id for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_repeated_rows_null_ids_and_clashing_names(spark):
    rows = [(None, "a", None, None, "x"), (None, "a", None, None, "x"), (1, "a", "en", 1, "long " * 100_000), (1, "a", "en", 1, "y")]
    docs = spark.createDataFrame([(*r, "kept", 7) for r in rows], SCHEMA + ", tree string, block int")
    leaves = docs.withColumn("leaf", merkle.digest(*(merkle.F.col(c) for c in merkle.DOCUMENT_COLUMNS)))
    found = merkle.manifest(leaves.drop("text")).collect()
    assert {(r.tree, r.block) for r in found} == {("kept", 7)}
    assert sorted((r.doc_id is not None, r.leaf, r.subroot, r.root) for r in found) == sorted(
        (r[0] is not None, *r[1:4]) for r in expected(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify_documents(docs, merkle.F.col("text"), merkle.F.lit(True)).count() == 0
