"""Mix documents so that the token totals of domains match targets.

A document belongs to each domain to some degree.  A naive Bayes classifier, trained on
the labelled documents, gives these degrees, and every document gets a rate, the number
of times it is expected in the mix.  The rates are not negative and bring the expected
tokens of every domain, ``sum(rate * tokens * degree)``, as close to the targets as
they can; projected-gradient steps for least squares find them, starting from 1.

Everything runs as DataFrame expressions.  Documents with almost the same degrees share
a rate, so each step sums over a table of such cells whose size depends on the number
of domains only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, whole_text
from tessera.session import read_table

#: Domains in the order in which labels decide: toxic documents, then poor ones, then the rest.
DOMAINS = ["toxic", "poor", "good"]
#: Shares of the mix's tokens.
WEIGHTS = {"toxic": 0.01, "poor": 0.04, "good": 0.95}
#: Times that the tokens of the domain with the largest weight are wanted.  Slightly more
#: than once, so that no document that clearly belongs to it is left out.
REPEATS = 1.1
#: Labelled documents that the classifier is trained on, about.
LABELLED = 10_000
#: Features that the classifier keeps, the most telling ones.
FEATURES = 1000
#: Cells for each domain's degree, from 0 to 1.
CELLS = 50
#: Gradient steps at most, and the distance to the targets, as a share of all tokens, that
#: ends them.  They also end when a step brings them hardly closer: not all targets can be met.
STEPS, TOLERANCE = 60, 1e-4


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, its words between ASCII white space, and ``seen``, what the classifier
    sees: its words, and how many capitals, signs and different words it has."""
    text, size = whole_text(), F.greatest(F.length(whole_text()), F.lit(1))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    different = F.array_remove(F.array_distinct(words), "")
    docs = docs.select(
        "*", different.alias("words"), F.when(trimmed == "", 0).otherwise(F.size(words)).cast("long").alias("n_tokens"),
        (F.regexp_count(text, F.lit("[A-Z]{4}")) / size).alias("capitals"), (F.regexp_count(text, F.lit("[!-+<-@|]")) / size).alias("signs"))
    shares = {"capitals": F.col("capitals"), "signs": F.col("signs"), "different": F.size("words") / F.greatest("n_tokens", F.lit(1))}
    style = F.array(*(F.concat(F.lit(f"{name} "), F.round(20 * share).cast("int").cast("string")) for name, share in shares.items()))
    return docs.withColumn("seen", F.concat("words", style)).drop("words", "capitals", "signs")


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float, list]:
    """Log prior of every domain, mean number of tokens, and rows of telling features with their share in each domain.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Labels that are null say
    nothing; of several for one document the worst counts.
    """
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    labels = labels.select(F.col("doc_id").alias("labelled"), domain.alias("domain")).where("labelled is not null and domain is not null")
    share = LABELLED / max(labels.count(), 1)
    chosen = stored(labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share * 1_000_000), "labelled")
    seen = docs.select("doc_id", "text").join(chosen, docs["doc_id"] == chosen["labelled"])
    counts = with_features(seen.select("domain", "text")).select(
        "domain", "n_tokens", F.explode(F.concat("seen", F.array(F.lit("")))).alias("feature")).groupBy("feature").agg(
        F.sum("n_tokens").alias("tokens"), *(F.count(F.when(F.col("domain") == d, 1)).alias(d) for d in DOMAINS))
    counts = stored(counts, "features")
    total = counts.where("feature = ''").first()
    tokens = total["tokens"] if total else 0
    total = {d: total[d] if total else 0 for d in DOMAINS}
    everything = sum(total.values())
    prior = {d: math.log((total[d] + 1) / (everything + len(DOMAINS))) for d in DOMAINS}

    # How often a feature is seen in a domain, and how much the difference to all documents tells in sum.
    overall = (sum(F.col(d) for d in DOMAINS) + 1) / (everything + 2)
    share = {d: (F.col(d) + overall) / (total[d] + 1) for d in DOMAINS}
    telling = sum(F.col(d) * F.log(x / overall) for d, x in share.items())
    chosen = counts.where("feature != ''").select("feature", *(x.alias(d) for d, x in share.items()), telling.alias("telling"))
    chosen = chosen.orderBy(F.desc("telling"), "feature").limit(FEATURES).collect()
    # Features are looked up from the front, so the common ones come first.
    return prior, max(tokens / max(everything, 1), 1.0), sorted(chosen, key=lambda w: -sum(w[d] for d in DOMAINS))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, its number of words, and ``degrees``, the
    probability of every domain in the order of ``DOMAINS``."""
    prior, length, shares = train(docs, labels)
    known = F.lit([w["feature"] for w in shares] or [""])
    # A feature that is missing tells as well, but less in a short text, which lacks most of them:
    # start as if all were missing, by the text's length, and correct for those seen.
    part = F.least(F.col("n_tokens") / length, F.lit(1.0))
    missing = {d: [math.log(1 - w[d]) for w in shares] for d in DOMAINS}
    start = lambda part: F.array(*(F.lit(prior[d]) + part * F.lit(float(sum(missing[d]))) for d in DOMAINS))
    tables = [(F.lit([math.log(w[d]) for w in shares] or [0.0]), F.lit(missing[d] or [0.0])) for d in DOMAINS]
    places = F.transform(F.array_intersect("seen", known), lambda f: (F.array_position(known, f) - 1).cast("int"))
    likelihoods = lambda part: F.aggregate(
        places, start(part), lambda s, i: F.array(*(s[k] + F.get(seen, i) - part * F.get(lost, i) for k, (seen, lost) in enumerate(tables))),
        # Relative to the likeliest domain, so that they can't all vanish.
        lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    rows = with_features(docs.select(F.struct("*").alias("row"), "text")).select(
        # As a lambda's variable the part is computed once, not for every feature.
        "row", "n_tokens", F.get(F.transform(F.array(part), likelihoods), F.lit(0)).alias("degrees"))
    whole = sum(F.col("degrees")[k] for k in range(len(DOMAINS)))
    return rows.select("row", "n_tokens", F.transform("degrees", lambda x: x / whole).alias("degrees"))


def with_rates(rows: DataFrame, weights: dict[str, float] = WEIGHTS, repeats: float = REPEATS) -> DataFrame:
    """``rows``, which have ``n_tokens`` and ``degrees`` and are read several times, with
    ``rate``.  Domains without any tokens are left out of the fit."""
    cell = F.transform("degrees", lambda x: F.floor(x * CELLS).cast("int"))
    rows = rows.withColumn("cell", cell)
    tokens = F.greatest("n_tokens", F.lit(1))  # an empty document has a rate, too
    cells = stored(rows.groupBy("cell").agg(
        F.sum(tokens).alias("tokens"), *(F.sum(tokens * F.col("degrees")[k]).alias(d) for k, d in enumerate(DOMAINS))), "cells")
    now = cells.agg(*(F.sum(d).alias(d) for d in DOMAINS)).first()
    present = {d: now[d] for d in DOMAINS if now[d]}
    main = max(weights, key=weights.get)
    total = repeats * present.get(main, 0) / weights[main]

    # A rate follows from the distances to the targets in all steps so far, so only these are kept.
    history: list[list[float]] = []
    last = math.inf
    for _ in range(STEPS if present else 0):
        sums = cells.agg(*(F.sum(_rate(history) * F.col(d)) for d in present)).first()
        distances = {d: reached - total * weights[d] for d, reached in zip(present, sums)}
        off = max(map(abs, distances.values())) / sum(present.values())
        if off <= TOLERANCE or off > 0.98 * last:
            break
        last = off
        history.append([distances[d] / present[d] if d in present else 0.0 for d in DOMAINS])
    rates = stored(cells.select("cell", _rate(history).alias("rate")), "rates")
    return rows.join(rates, "cell").drop("cell")


def _rate(history: list[list[float]]) -> Column:
    """The rate of a cell after gradient steps with these distances, none below 0."""
    if not history:
        return F.lit(1.0)
    return F.aggregate(F.array(*map(F.lit, history)), F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - sum(F.col(d) * step[k] for k, d in enumerate(DOMAINS)) / F.col("tokens")))


def _copies() -> Column:
    """The rate as a whole number: rounded up as often as its fraction says, by a draw
    that depends on the document alone."""
    draw = F.pmod(F.xxhash64(F.col("row.doc_id"), F.col("key")), F.lit(1 << 20)) / (1 << 20)
    return F.floor(F.col("rate") + draw).cast("int")


def rated(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rate of every document: ``doc_id``, ``n_tokens``, the degree of each domain,
    ``rate``, and ``copies``, how often the document is in the mix.

    A null text is empty.  Without labelled documents all domains are equally likely.
    """
    rows = scored(docs.select("doc_id", "text"), labels)
    rows = stored(rows.select(F.struct("row.doc_id").alias("row"), F.xxhash64("row.text").alias("key"), "n_tokens", "degrees"), "degrees")
    return with_rates(rows).select(
        "row.doc_id", "n_tokens", *(F.col("degrees")[k].alias(d) for k, d in enumerate(DOMAINS)), "rate", _copies().alias("copies"))


def mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with every row as often as its rate says, all columns unchanged."""
    rows = stored(scored(docs, labels).withColumn("key", F.xxhash64("row.text")), "degrees")
    rows = with_rates(rows).where(_copies() > 0)
    return rows.select("row", F.explode(F.sequence(F.lit(1), _copies())).alias("copy")).select("row.*")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Domain degrees and mixing rate of every document."""
    return rated(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
