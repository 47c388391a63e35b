"""Block or allow URLs by rules, and by a classifier where no rule fits.

The classifier, gradient-boosted trees, looks at the form of a URL only: lengths, depth,
digits, entropy, parameters, and how often URLs with the same host suffix were bad among
the labelled ones.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.session import read_table

#: Host and path prefix of each rule, and what it decides; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled URLs that the trees are trained on, about.
LABELLED = 20_000
TREES, DEPTH = 12, 4
#: Probability from which on a URL is blocked.
BLOCK_FROM = 0.5

FEATURES = ["url_length", "host_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters", "suffix_count", "suffix_bad"]


def parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule for the host or a domain above it whose path starts the URL's, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def suffix(host: Column) -> Column:
    """The last three labels of a host."""
    return F.substring_index(host, ".", -3)


def _with_form(urls: DataFrame) -> DataFrame:
    """Adds the features that a URL has by itself, and its host's suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = parts(F.col("url"))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")

    def share(char: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / size

    entropy = F.aggregate(F.filter(F.array_distinct(chars), lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "depth": F.regexp_count(path, F.lit("/[^/]")),
        "labels": F.size(F.split(host, r"\.")), "hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size, "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")), "suffix": suffix(host)})


def with_block_probability(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``urls``, which have a column ``url``, with ``probability`` of being bad.

    ``labelled`` has ``url`` and ``bad`` (0 or 1).  Without examples of both kinds the
    probability is the share of bad ones, or 0.
    """
    labelled = labelled.where("url is not null and bad is not null").select("url", F.col("bad").cast("double").alias("bad"))
    suffixes = stored(labelled.groupBy(suffix(parts(F.col("url"))[0]).alias("suffix")).agg(F.count("*").alias("n"), F.sum("bad").alias("n_bad")), "suffixes")
    count, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_bad"), F.lit(0.0))).first()
    share = LABELLED / max(count, 1)
    chosen = stored(_with_form(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)), "labelled-urls")
    rows = urls.select(F.struct("*").alias("row"), "url")
    if bad in (0, count) or chosen.isEmpty():
        return rows.select("row", F.lit(bad / max(count, 1)).alias("probability"))

    def features(rows: DataFrame, own: Column) -> DataFrame:
        # A labelled URL doesn't see its own label in its suffix.
        n, n_bad = F.coalesce("n", F.lit(0)), F.coalesce("n_bad", F.lit(0.0))
        seen = F.when(own.isNull(), 0).otherwise(1)
        rows = rows.join(suffixes, "suffix", "left").withColumns({
            "suffix_count": n - seen, "suffix_bad": (n_bad - F.coalesce(own, F.lit(0.0)) + 10 * bad / count) / (n - seen + 10)})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    trees = GBTClassifier(labelCol="bad", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(features(chosen, F.col("bad")).select("bad", "features").coalesce(4))
    found = trees.transform(features(_with_form(rows), F.lit(None).cast("double")))
    return found.select("row", vector_to_array("probability")[1].alias("probability"))


def judged(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``probability`` of every page."""
    rows = with_block_probability(pages.select("page_id", "url"), labelled)
    host, path = parts(F.col("row.url"))
    rows = rows.select("row.page_id", host.alias("host"), path.alias("path"), "probability")
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    by_form = F.when(F.col("probability") >= BLOCK_FROM, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_form).alias("verdict"), "probability")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL.  A URL ends in the number of its document; the labels of
    documents, toxic or of low quality, are the labels of their URLs."""
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    number = F.regexp_extract(parts(F.col("url"))[1], r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    urls = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when((F.col("toxic") == 0) | (F.col("quality") == 1), 0)
    return judged(pages, urls.join(labels, "doc_id").select("url", bad.alias("bad")))
