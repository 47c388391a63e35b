"""A Merkle manifest: one root for a whole table, and for every row a proof against it.

Rows are leaves.  Each source has a tree of its own, whose root is a leaf of one more
tree over the sources.  A node is the SHA-256 of up to three neighbouring nodes one level
below, written as hexadecimal text one after the other.

Blocks of 81 neighbouring leaves compute their lower levels alone.  The levels above come
from a butterfly exchange: in round ``r``, the three blocks at the same place in
neighbouring subtrees of ``3 ** r`` blocks swap those subtrees' roots, and each hashes
their common parent itself.  After the last round every block holds the root and its own
upper proof; nothing is handed down the tree again.  Where the last subtree has fewer
blocks than its neighbours, they send its root to the places it lacks in turn, so no
block is asked by more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.session import read_table

FANOUT = 3
#: Levels that a block computes alone.
BLOCK_LEVELS = 4
#: The columns of a document that its leaf covers.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Rounds of the exchange between two written tables.
ROUNDS_PER_TABLE = 4


def digest(*values: Column) -> Column:
    """SHA-256 of ``values`` as lower-case hexadecimal text.

    Each value is written as its length in UTF-8 bytes, a colon and itself, a null as ``-``,
    so different rows never have the same text.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the neighbours in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours in ``proof``, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's source), ``root`` and ``proof``.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``, a digest as from ``digest``; other
    columns of sortable types are kept.  Within a source, leaves are ordered by doc_id and,
    if that is null (first) or repeated, by digest; repeated rows are leaves of their own.
    Sources are ordered by their UTF-8 bytes, null first.  ``proof`` has one entry for each
    level, with the neighbours ``before`` and ``after`` the node.  An empty table has no root.
    """
    # A source's name in the tables below: never null, and in the same order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    blocks, uppers = _trees(leaves.select(tree.alias("tree"), F.col("doc_id").alias("rank"), F.col("leaf").alias("node"),
                                          F.struct(*leaves.columns).alias("row")))
    subroots = uppers.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("root").alias("node"), F.struct("tree").alias("row"))
    top_blocks, top_uppers = _trees(subroots)
    top = top_blocks.join(top_uppers, ["tree", "block"]).select(F.explode("leaves").alias("leaf"), "root", "upper").select(
        F.col("leaf.row.tree").alias("tree"), F.col("root").alias("top"), F.concat("leaf.proof", "upper").alias("above"))
    # Both joins meet one row for each block, however large the source is.
    uppers = stored(uppers.join(top, "tree").select("tree", "block", "root", "top", F.concat("upper", "above").alias("upper")), "merkle-proofs")
    rows = blocks.join(uppers, ["tree", "block"]).select(F.explode("leaves").alias("leaf"), "root", "top", "upper")
    return rows.select(*(F.col("leaf.row")[name].alias(name) for name in leaves.columns), F.col("root").alias("subroot"),
                       F.col("top").alias("root"), F.concat("leaf.proof", "upper").alias("proof"))


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the tree of every ``tree`` in ``nodes`` (``tree``, ``rank``, ``node``, ``row``).

    Returns the blocks (``tree``, ``block``, ``leaves`` with ``row`` and the lower ``proof``)
    and what the exchange adds to each (``tree``, ``block``, ``root``, ``upper``).
    """
    placed = _placed(nodes)
    side = FANOUT ** BLOCK_LEVELS
    blocks = placed.groupBy("tree", "size", F.expr(f"place div {side}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "row"))).alias("leaves"))
    blocks = blocks.withColumn("level0", F.col("leaves.node"))
    for level in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level{level + 1}", F.when(_has_level(level), _parents(F.col(f"level{level}"))).otherwise(F.col(f"level{level}")))
    leaves = F.transform("leaves", lambda leaf, i: F.struct(leaf["row"].alias("row"), _lower_proof(i).alias("proof")))
    blocks = stored(blocks.select("tree", "block", "size", F.col(f"level{BLOCK_LEVELS}")[0].alias("root"), leaves.alias("leaves")), "merkle-blocks")
    uppers = blocks.select("tree", "block", "root", F.expr(f"(size + {side - 1}) div {side}").alias("blocks"),
                           F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("upper"))
    return blocks.select("tree", "block", "leaves"), _exchange(uppers)


def _placed(nodes: DataFrame) -> DataFrame:
    """Add ``place``, a node's number in its tree, and ``size``, the nodes of the tree.

    Range partitions cut a large tree into runs; a row meets its own run's offset only.
    """
    rows = stored(nodes, "merkle-leaves").orderBy("tree", "rank", "node")
    rows = stored(rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "merkle-order")
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = W.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(runs, ["tree", "part"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "node", "row")


def _has_level(level: int) -> Column:
    """Whether several nodes of the tree remain after ``level`` levels."""
    return F.col("size") > FANOUT ** level


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(FANOUT))
    return F.transform(runs, lambda first: F.sha2(F.array_join(F.slice(nodes, first + 1, FANOUT), ""), 256))


def _lower_proof(place: Column) -> Column:
    """Neighbours of the leaf at ``place`` in its block, level by level."""
    def neighbours(level: int) -> Column:
        nodes, at = F.col(f"level{level}"), F.floor(place / FANOUT ** level).cast("int")
        within = at % FANOUT
        return F.struct(F.array_join(F.slice(nodes, at - within + 1, within), "").alias("before"),
                        F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - within), "").alias("after"))

    levels = F.array(*(F.when(_has_level(level), neighbours(level)) for level in range(BLOCK_LEVELS)))
    return F.filter(levels, lambda level: level.isNotNull())


def _exchange(state: DataFrame) -> DataFrame:
    """Run the butterfly over ``state`` (``tree``, ``block``, ``blocks``, ``root``, ``upper``)."""
    most = state.agg(F.max("blocks")).first()[0] or 0
    done = 0
    while FANOUT ** done < most:
        state = _round(state, FANOUT ** done)
        done += 1
        if done % ROUNDS_PER_TABLE == 0 or FANOUT ** done >= most:
            state = stored(state, "merkle-round")
    return state.drop("blocks")


def _round(state: DataFrame, span: int) -> DataFrame:
    """Swap the roots of neighbouring subtrees of ``span`` blocks and hash their parents."""
    digit, offset = F.expr(f"block div {span} % {FANOUT}"), F.expr(f"block % {span}")
    members = F.least(F.lit(span).cast("long"), F.col("blocks") - F.col("block") + offset)
    # A short last subtree also serves the places that it lacks.
    served = F.when((digit > 0) & (members < span), F.sequence(offset, F.lit(span - 1).cast("long"), members)).otherwise(F.array(offset))
    sent = state.select("tree", "blocks", F.expr(f"block div {span * FANOUT}").alias("parent"), digit.alias("digit"), "root",
                        "block", "upper", offset.alias("offset"), F.explode(served).alias("place"))
    own = F.when(F.col("offset") == F.col("place"), F.struct("block", "upper"))
    groups = sent.groupBy("tree", "blocks", "parent", "place").agg(
        F.array_sort(F.collect_list(F.struct("digit", "root", own.alias("own")))).alias("nodes"))
    groups = groups.select("tree", "blocks", "nodes", F.explode(F.filter("nodes", lambda node: node["own"].isNotNull())).alias("me"))

    def roots(keep) -> Column:
        return F.array_join(F.transform(F.filter("nodes", keep), lambda node: node["root"]), "")

    grows = F.col("blocks") > span
    level = F.struct(roots(lambda node: node["digit"] < F.col("me.digit")).alias("before"),
                     roots(lambda node: node["digit"] > F.col("me.digit")).alias("after"))
    return groups.select(
        "tree", F.col("me.own.block").alias("block"), "blocks",
        F.when(grows, F.sha2(roots(lambda node: F.lit(True)), 256)).otherwise(F.col("me.root")).alias("root"),
        F.when(grows, F.concat("me.own.upper", F.array(level))).otherwise(F.col("me.own.upper")).alias("upper"))


def verify_documents(docs: DataFrame, altered_text: Column, altered: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check a second version of it against the proofs.

    In the second version the rows where ``altered`` holds have ``altered_text`` as their
    text.  Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, and for the
    second version ``folded_root`` and ``verified``.
    """
    second = [altered_text if name == "text" else F.col(name) for name in DOCUMENT_COLUMNS]
    leaves = docs.select(F.col("doc_id"), F.col("source"), digest(*(F.col(name) for name in DOCUMENT_COLUMNS)).alias("leaf"),
                         F.when(altered, digest(*second)).alias("other"))
    rows = manifest(leaves).withColumn("folded_root", fold(F.coalesce("other", "leaf"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def merkle_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a version in which the documents whose id
    has an even CRC-32 lost their line ends."""
    even = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    return verify_documents(read_table(spark, folder, "documents"), F.replace("text", F.lit("\n"), F.lit("")), even)
