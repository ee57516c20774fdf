"""URL filters: rules for known hosts and a learned verdict for all others.

Logistic regression over hashed character n-grams of host and path learns from a small table of
labelled URLs and judges what no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.sources.tables import read_table

#: (host, path, verdict): the host and its subdomains, where the path starts with the rule's.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
GRAM = 3
FEATURES = 1 << 12
#: The classifier learns from at most this many labelled URLs.
LABELLED_URLS = 5_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for null and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    fitting = None
    for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return fitting if fitting is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def grams(host: Column, path: Column, n: int = GRAM) -> Column:
    """Character n-grams of host and path, marked so that the same letters differ between them."""
    def of(text: Column, mark: str) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))

    return F.concat(of(host, "h"), of(path, "p"))


def featured(rows: DataFrame) -> DataFrame:
    """Add the hashed ``features`` of ``host`` and ``path``."""
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(rows.withColumn("grams", grams(F.col("host"), F.col("path")))).drop("grams")


def judge(urls: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``urls (page_id, url)``.

    The longest fitting rule decides; elsewhere the model does, whose probability of ``allow`` is
    ``score``.  It learns from ``labelled (url, verdict)``, by default a fixed sample of at most
    ``LABELLED_URLS`` different URLs that a rule covers.  With nothing to learn from, everything is allowed.
    A null URL has an empty host and path; repeated rows and URLs of any length are judged like others.
    """
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    located = urls.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = located.withColumn("found", rule).select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruling")
    )
    if labelled is None:
        examples = ruled.where(F.col("rule").isNotNull()).select("url", F.col("ruling").alias("verdict"))
        labelled = examples.distinct().orderBy(F.xxhash64("url"), "url").limit(LABELLED_URLS)
    training = stored(
        labelled.select(
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            (F.col("verdict") == "allow").cast("double").alias("label"),
        ).where(F.col("label").isNotNull()),
        "labelled_urls",
    )
    if training.isEmpty():
        scored = ruled.withColumn("score", F.lit(1.0))
    else:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(featured(training))
        scored = model.transform(featured(ruled)).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruling", learned).alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every row of ``pages``."""
    return judge(read_table(spark, data_dir, "pages"))
