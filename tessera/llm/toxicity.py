"""Toxicity of texts from their nearest labelled examples.

1. A bounded sample of labelled texts shows which words and word beginnings are clearly
   more frequent in toxic texts.  These are the terms; other words say nothing about the
   label and would only blur distances.
2. Every text becomes a TF-IDF vector over the terms.  How many texts hold a term is
   counted over all texts.
3. The sampled texts are the examples of an inverted index.  Similar examples lie in
   blocks, and for each term the index knows its largest weight in every block.  A search
   opens blocks in order of the cosine that their largest weights allow, and ends when no
   other block can reach the examples found so far, so the nearest examples are exact.
4. The examples vote, nearer ones more.  Votes become probabilities by a rising step
   function fitted on the examples themselves, each without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, whole_text
from tessera.llm.words import hash_spans, pieces, plain_words
from tessera.session import read_table

#: Labelled texts that the model is fitted on, at most; the bound of the index as well.
EXAMPLES = 20_000
#: Terms of the model, at most; the ones most clearly tied to toxic texts.
TERMS = 4096
#: Lengths of the word beginnings that are terms beside whole words.
BEGINNINGS = (4, 6)
#: Least G statistic of a term against the label: odds of about one in a million by chance.
EVIDENCE = 25.0
#: Least share of toxic texts among those with a term, as a multiple of their share in all.
LIFT = 3.0
#: Examples of one block, and those that vote.
BLOCK = 64
NEAREST = 15
#: An example at distance 0 counts as much as so many at distance 1.
SHARPNESS = 50.0


def features(word: str) -> list[str]:
    """The terms a word can count for: itself, closed by ``$``, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, and for every occurrence its word and its text."""
    words = plain_words(texts)
    _, first, which = np.unique(hash_spans(words.data, words.start, words.end), return_index=True, return_inverse=True)
    data = words.data.tobytes()
    return [data[a:b].decode().lower() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())], which, words.text


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold a feature, summed over a piece of the table."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        for first, last in pieces(batch["text"]):
            spelled, which, text = _distinct_words(batch["text"].slice(first, last - first))
            number: dict[str, int] = {}
            of_word = [[number.setdefault(f, len(number)) for f in features(word)] for word in spelled]
            sizes = np.fromiter(map(len, of_word), np.int64, len(of_word))
            flat = np.fromiter((f for fs in of_word for f in fs), np.int64, int(sizes.sum()))
            start = np.cumsum(sizes) - sizes
            held = np.unique(text * len(spelled) + which)
            text, which = held // max(len(spelled), 1), held % max(len(spelled), 1)
            many = sizes[which]
            at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many - start[which], many)
            held = np.unique(np.repeat(text, many) * len(number) + flat[at])
            text, feature = held // max(len(number), 1), held % max(len(number), 1)
            n = np.bincount(feature, minlength=len(number))
            bad = np.bincount(feature, toxic[first:last][text], minlength=len(number)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(list(number), pa.string()), pa.array(n), pa.array(bad)], ["term", "n", "n_toxic"])


def _association(n: Column, n_toxic: Column, total: int, toxic: int) -> Column:
    """The G statistic of a two by two table: texts with and without a term, by label."""
    def part(seen: Column, row: Column, column: float) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen * total / (row * column))).otherwise(0.0)

    return (part(n_toxic, n, toxic) + part(n - n_toxic, n, total - toxic)
            + part(toxic - n_toxic, total - n, toxic) + part(total - toxic - n + n_toxic, total - n, total - toxic))


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms that are clearly more frequent in toxic ones of ``examples`` (``text``, ``toxic``)."""
    different = examples.dropDuplicates(["text", "toxic"])
    total, toxic = different.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return []
    counts = different.mapInArrow(_feature_counts, "term string, n long, n_toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    clear = counts.where((F.col("n_toxic") * total > LIFT * toxic * F.col("n")) | (F.col("n_toxic") == F.col("n"))).withColumn(
        "g", _association(F.col("n"), F.col("n_toxic"), total, toxic)).where(F.col("g") >= EVIDENCE)
    return [row.term for row in clear.orderBy(F.desc("g"), "term").limit(TERMS).collect()]


def _vectors(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """Numbers and counts of the terms in every text."""
    number = {term: i for i, term in enumerate(terms)}
    for batch in batches:
        for first, last in pieces(batch["text"]):
            spelled, which, text = _distinct_words(batch["text"].slice(first, last - first))
            hits = [[number[f] for f in features(word) if f in number] for word in spelled]
            sizes = np.fromiter(map(len, hits), np.int64, len(hits))
            flat = np.fromiter((f for fs in hits for f in fs), np.int64, int(sizes.sum()))
            start, many = np.cumsum(sizes) - sizes, sizes[which]
            at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many - start[which], many)
            held, n = np.unique(np.repeat(text, many) * max(len(terms), 1) + flat[at], return_counts=True)
            bounds = np.searchsorted(held // max(len(terms), 1), np.arange(last - first + 1)).astype(np.int32)
            found = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (held % max(len(terms), 1), n)]
            yield pa.RecordBatch.from_arrays([*(column.slice(first, last - first) for column in batch.columns[:-1]), *found],
                                             [*batch.schema.names[:-1], "terms", "counts"])


@dataclass
class Index:
    """Examples by term and block.  ``starts[t, b]:starts[t, b + 1]`` are the entries of term
    ``t`` in block ``b``, ``largest[t, b]`` is the largest weight among them."""

    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    weights: np.ndarray
    largest: np.ndarray
    without_terms: float
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))


def weigh(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text, with length 1."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt((weights * weights).sum())


def build_index(ids: list[int], toxic: list[int], terms: list[np.ndarray], counts: list[np.ndarray], idf: np.ndarray) -> Index:
    """Index examples given by their ids, labels, and the terms with counts of each."""
    toxic = np.array(toxic, np.float64)
    empty = np.array([len(t) == 0 for t in terms], bool)
    # One more toxic and one more clean example keep the shares off 0 and 1.
    without = float((toxic[empty].sum() + toxic.mean()) / (empty.sum() + 1)) if len(toxic) else 0.0
    weights = [weigh(t, c, idf) if len(t) else np.zeros(0) for t, c in zip(terms, counts)]
    # Examples whose heaviest terms are the same come together.
    heaviest = [tuple(t[np.argsort(-w, kind="stable")[:3]].tolist()) for t, w in zip(terms, weights)]
    order = sorted(np.flatnonzero(~empty).tolist(), key=lambda i: (heaviest[i], ids[i]))
    blocks = -(-len(order) // BLOCK)
    member = np.repeat(np.arange(len(order)), [len(terms[i]) for i in order])
    term = np.concatenate([np.zeros(0, np.int64), *(terms[i] for i in order)]).astype(np.int64)
    weight = np.concatenate([np.zeros(0), *(weights[i] for i in order)])
    cell = term * (blocks + 1) + member // BLOCK
    by_cell = np.argsort(cell, kind="stable")
    cell, member, weight = cell[by_cell], member[by_cell], weight[by_cell]
    starts = np.searchsorted(cell, np.arange(len(idf) * (blocks + 1))).reshape(len(idf), blocks + 1)
    largest = np.zeros(len(idf) * (blocks + 1))
    np.maximum.at(largest, cell, weight)
    return Index(idf, np.array(ids, np.int64)[order], toxic[order], starts, member, weight,
                 largest.reshape(len(idf), blocks + 1)[:, :blocks], without)


def nearest(index: Index, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` examples with the largest cosines above 0, ties by place, and their cosines."""
    reach = weights @ index.largest[terms]
    order = np.argsort(-reach, kind="stable")
    order = order[reach[order] > 0]
    found, cosines, done = np.zeros(0, np.int64), np.zeros(0), 0
    while done < len(order) and (len(found) < count or reach[order[done]] >= cosines[-1] - 1e-12):
        # Each step opens twice as many blocks as the last one.
        opened = order[done : done + max(done, 2)]
        done += len(opened)
        place = np.full(index.largest.shape[1], -1)
        place[opened] = np.arange(len(opened))
        first, last = index.starts[terms][:, opened], index.starts[terms][:, opened + 1]
        sizes = (last - first).ravel()
        at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - first.ravel(), sizes)
        members = index.members[at]
        sums = np.bincount(place[members // BLOCK] * BLOCK + members % BLOCK,
                           np.repeat(np.repeat(weights, len(opened)), sizes) * index.weights[at], len(opened) * BLOCK)
        held = np.flatnonzero(sums)
        found = np.concatenate([found, opened[held // BLOCK] * BLOCK + held % BLOCK])
        cosines = np.concatenate([cosines, sums[held]])
        best = np.lexsort((found, -np.round(cosines, 12)))[:count]
        found, cosines = found[best], cosines[best]
    return found, cosines


def vote(index: Index, found: np.ndarray, cosines: np.ndarray) -> float:
    """Share of toxic examples, each weighted by its nearness."""
    weights = 1 / (1 / SHARPNESS + 1 - np.minimum(cosines, 1))
    return float((weights * index.toxic[found]).sum() / weights.sum())


def rising_steps(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function from votes to shares of toxic examples that fits them best, as
    points to interpolate: neighbours whose shares would fall are pooled."""
    values, which = np.unique(votes, return_inverse=True)
    pools = []
    for value, n, bad in zip(values, np.bincount(which), np.bincount(which, toxic)):
        pools.append([value * n, n, bad])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    place, n, bad = np.array(pools).T
    return place / n, bad / n


def _judge(batches: Iterator[pd.DataFrame], index: Index, terms: list[str], leave_out: bool = False) -> Iterator[pd.DataFrame]:
    """Score vectors.  With ``leave_out``, an example doesn't vote on itself and the vote isn't calibrated."""
    for batch in batches:
        scores, neighbours, evidence = [], [], []
        known: dict[bytes, tuple] = {}
        for doc_id, held, counts in zip(batch["doc_id"], batch["terms"], batch["counts"]):
            key = held.tobytes() + counts.tobytes()
            if leave_out or key not in known:
                known[key] = _score(index, held, counts, terms, doc_id if leave_out else None)
            score, near, shared = known[key]
            scores.append(score)
            neighbours.append(near)
            evidence.append(shared)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "neighbours": neighbours, "evidence": evidence})


def _score(index: Index, held: np.ndarray, counts: np.ndarray, terms: list[str], itself: int | None) -> tuple[float, list[int], list[str]]:
    if len(held) == 0 or len(index.ids) == 0:
        return index.without_terms, [], []
    weights = weigh(held, counts, index.idf)
    found, cosines = nearest(index, held, weights, NEAREST + (itself is not None))
    if itself is not None:
        others = index.ids[found] != itself
        found, cosines = found[others][:NEAREST], cosines[others][:NEAREST]
    if len(found) == 0:
        return index.without_terms, [], []
    heavy = [terms[held[i]] for i in np.argsort(-weights, kind="stable")[:5]]
    score = vote(index, found, cosines)
    if itself is None:
        score = float(np.interp(score, *index.steps))
    return score, index.ids[found].tolist(), heavy


def score_texts(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Score every row of ``docs`` by its ``text`` alone.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others don't count) for the documents that
    may be learned from, ``examples`` of which at most are taken, by a hash of their ids.

    Returns ``doc_id``, ``score`` (0 to 1, the probability of label 1), ``neighbours`` (ids
    of the examples that voted) and ``evidence`` (the text's heaviest terms; ``$`` closes a
    whole word).  A text without terms, a null or empty one included, has the share of toxic
    examples among those without terms.  Without labels, all scores are 0.  Repeated rows
    are scored alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    # At most ``examples`` rows, so that every task can hold them.
    chosen = F.broadcast(stored(chosen, "toxicity-labels"))
    sample = stored(rows.join(chosen, "doc_id").select("doc_id", "toxic", "text"), "toxicity-examples")
    terms = telling_terms(sample)
    vectors = stored(rows.mapInArrow(partial(_vectors, terms=terms), "doc_id long, terms array<int>, counts array<int>"), "toxicity-terms")

    frequency = np.zeros(len(terms))
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    idf = np.log((1 + vectors.count()) / (1 + frequency)) + 1
    # Repeated ids could make the sample larger than it is meant to be.
    held = vectors.join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.min(F.struct("terms", "counts")).alias("vector"))
    held = held.select("doc_id", "toxic", "vector.*").orderBy("doc_id").toPandas()
    index = build_index(held["doc_id"].tolist(), held["toxic"].tolist(),
                        *([np.array(x, np.int64) for x in held[name]] for name in ("terms", "counts")), idf)
    result = "doc_id long, score double, neighbours array<long>, evidence array<string>"
    if len(index.ids):
        tried = vectors.join(chosen, "doc_id").where("size(terms) > 0").dropDuplicates(["doc_id"])
        votes = tried.mapInPandas(partial(_judge, index=index, terms=terms, leave_out=True), result).join(chosen, "doc_id").select("score", "toxic").toPandas()
        index.steps = rising_steps(votes["score"].to_numpy(), votes["toxic"].to_numpy(np.float64))
    return vectors.mapInPandas(partial(_judge, index=index, terms=terms), result)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, by the CRC-32 of their ids, is never learned from."""
    def held_out(table: DataFrame) -> Column:
        return F.coalesce(F.crc32(table["doc_id"].cast("string")) % 5 == 0, F.lit(True))

    labels = read_table(spark, folder, "labels")
    scored = score_texts(read_table(spark, folder, "documents"), labels.where(~held_out(labels)))
    return scored.select("doc_id", held_out(scored).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "neighbours", "evidence")
