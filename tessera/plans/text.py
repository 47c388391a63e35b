"""Word counts and the sampled top-k accuracy study over the ``documents`` table.

Words are maximal runs of characters other than space and newline, with
punctuation attached.  All counting is a map-side combined ``groupBy``; top-k
lists are distributed top-k selections (``orderBy().limit(k)``), so no task ever
holds the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import uniform, words
from tessera.operators.iterate import checkpointed
from tessera.session import read_table

# Sampling rates and list sizes of the top-k error sweep.
SWEEP_RATES = (1.0, 0.5, 0.1, 0.05, 0.01, 0.005, 0.001, 0.0005, 0.0001)
SWEEP_KS = tuple(list(range(10, 101, 10)) + list(range(200, 1001, 100)) + list(range(2000, 10001, 1000)))

DEFAULT_SEED = 17


def word_occurrences(documents: DataFrame, lower: bool) -> DataFrame:
    """One row per word occurrence: ``doc_id, position, word``."""
    return documents.select(
        "doc_id", F.posexplode(words("text", lower=lower)).alias("position", "word")
    )


def word_count(documents: DataFrame) -> DataFrame:
    """Case-sensitive count of every word; the row count is the vocabulary size."""
    return (
        documents.select(F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest counts, ties by word, with their rank.

    ``orderBy(...).limit(k)`` is a distributed top-k (each partition keeps its own
    best ``k`` before the merge), so only ``k`` rows ever meet in one task.
    """
    order = [F.desc("n"), F.asc("word")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words, ties by word (code point order)."""
    counts = (
        documents.select(F.explode(words("text", lower=True)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return _ranked(counts, k).select("rank", "word", "n")


def top_words_sampled(documents: DataFrame, k: int = 10, rate: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Top ``k`` lower-cased words over a Bernoulli sample of word occurrences.

    Each occurrence (document, position) is kept with probability ``rate``; counts
    are not scaled up.  The draw is a hash of the seed and the occurrence, so the
    same seed always gives the same rows.
    """
    occ = word_occurrences(documents, lower=True)
    kept = occ if rate >= 1.0 else occ.where(uniform(seed, "doc_id", "position") < F.lit(rate))
    counts = kept.groupBy("word").agg(F.count("*").alias("n"))
    return _ranked(counts, k).select("rank", "word", "n")


def sampling_sweep(documents: DataFrame, ks=SWEEP_KS, rates=SWEEP_RATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled top-k error for every (k, rate) pair in one scan of the text.

    Each rate draws its own sample (seed ``seed + index``), and one sample serves
    every k.  Per word the job counts all occurrences and, with one ``count_if``
    per rate, the kept ones; the per-rate rankings are then joined to the exact
    ranking.  A word is in both top-k lists exactly when the larger of its two
    ranks is at most k, so the overlap for every k is a cumulative count.
    """
    kmax = max(ks)
    occ = word_occurrences(documents, lower=True)
    aggs = [F.count("*").alias("n_exact")]
    for i, r in enumerate(rates):
        if r >= 1.0:
            aggs.append(F.count("*").alias(f"n_{i}"))
        else:
            aggs.append(F.count_if(uniform(seed + i, "doc_id", "position") < F.lit(r)).alias(f"n_{i}"))
    per_word = checkpointed(occ.groupBy("word").agg(*aggs))

    exact = _ranked(per_word.select("word", F.col("n_exact").alias("n")), kmax).select(
        "word", F.col("rank").alias("exact_rank")
    )
    # One distributed top-k per rate over the same per-word counts (computed once).
    sampled = None
    for i in range(len(rates)):
        top = _ranked(per_word.select("word", F.col(f"n_{i}").alias("n")).where(F.col("n") > 0), kmax).select(
            F.lit(i).alias("rate_index"), "word", F.col("rank").alias("sampled_rank"))
        sampled = top if sampled is None else sampled.unionByName(top)

    ks_sorted = sorted(ks)
    ks_array = F.array(*[F.lit(k) for k in ks_sorted])
    # Smallest list size k at which the word is in both lists.
    first_k = sampled.join(exact, "word", "inner").select(
        "rate_index",
        F.element_at(
            F.filter(ks_array, lambda k: k >= F.greatest("exact_rank", "sampled_rank")), 1
        ).alias("k"),
    )
    counts = first_k.groupBy("rate_index", "k").agg(F.count("*").alias("c"))
    grid = (
        documents.sparkSession.range(1)
        .select(F.explode(F.array(*[F.lit(i) for i in range(len(rates))])).alias("rate_index"))
        .select("rate_index", F.explode(ks_array).alias("k"))
    )
    cumulative = Window.partitionBy("rate_index").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    overlap = (
        grid.join(counts, ["rate_index", "k"], "left")
        .select("rate_index", "k", F.sum(F.coalesce("c", F.lit(0))).over(cumulative).alias("o"))
    )
    rate_col = F.element_at(F.array(*[F.lit(float(r)) for r in rates]), F.col("rate_index") + 1)
    return overlap.select(
        F.col("k").cast("int").alias("k"),
        rate_col.alias("rate"),
        (F.lit(1.0) - F.col("o") / F.col("k").cast("double")).alias("error"),
    )


# ---------------------------------------------------------------- table jobs

def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "documents"))


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(read_table(spark, folder, "documents"), k=10)


def top_words_sampled_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words_sampled(read_table(spark, folder, "documents"), k=10, rate=0.1)


def topk_error_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling_sweep(read_table(spark, folder, "documents"), ks=(10, 100), rates=(1.0, 0.5, 0.1))


def sampling_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling_sweep(read_table(spark, folder, "documents"))


TOP_WORDS_SQL = """
WITH w AS (
  SELECT unnest(regexp_split_to_array(lower(coalesce(text, '')), '[ \n]')) AS word FROM documents
), c AS (
  SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
), r AS (
  SELECT row_number() OVER (ORDER BY n DESC, word ASC) AS rank, word, n FROM c
)
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10
"""

WORD_COUNT_SQL = """
WITH w AS (
  SELECT unnest(regexp_split_to_array(coalesce(text, ''), '[ \n]')) AS word FROM documents
)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""
