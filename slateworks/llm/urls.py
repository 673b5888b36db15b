"""Allow and block verdicts for URLs: rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled URL table.  Everything runs as DataFrame
and ML pipeline operations in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Verdict, host and path of each rule.
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty for NULL or no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty for NULL or no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence = RULES) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """

    def choose(rest: Column, rule: tuple[str, str, str]) -> Column:
        verdict, domain, start = rule
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        return F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rest)

    shortest_first = sorted(rules, key=lambda rule: len(rule[1] + rule[2]))
    return reduce(choose, shortest_first, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _ngrams(sizes: Sequence[int]) -> Column:
    """Character n-grams of host and path, each marked with the part it is from."""

    def of(mark: str, part: str, size: int) -> Column:
        text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substr(text, at, F.lit(size))))

    return F.concat(*(of(mark, part, size) for mark, part in (("h", "host"), ("p", "path")) for size in sizes))


def train(labelled: DataFrame, sizes: Sequence[int] = (2, 3, 4), features: int = 1 << 14) -> PipelineModel | None:
    """Model from a table of ``host, path, blocked`` (0 or 1); None unless it has both labels."""
    kinds = labelled.select("blocked").where(F.col("blocked").isNotNull()).distinct().count()
    if kinds < 2:
        return None
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True)
    regression = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=50)
    rows = hashing.transform(labelled.where(F.col("blocked").isNotNull()).withColumn("ngrams", _ngrams(sizes)))
    return PipelineModel([hashing, regression.fit(rows.select("features", "blocked"))])


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    rules: Sequence = RULES,
    sample: int = 5_000,
    key: str = "page_id",
    url: str = "url",
    sizes: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Verdict of every URL: ``key, host, path, rule, verdict``.

    The longest matching rule decides; where none fits (``rule`` is NULL), the
    model does.  It learns from ``labelled`` (``host, path, blocked``) or, if
    none is given, from about ``sample`` different URLs of ``pages`` that the
    rules cover, however often each is repeated.  URLs that are NULL or have no ``://`` have an empty host and
    path and are judged like any other.  If there is nothing to learn from,
    the rest is allowed.
    """
    parts = pages.select(F.col(key).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        covered = judged.where("found is not null").select(
            "host", "path", (F.col("found.verdict") == BLOCK).cast("double").alias("blocked")
        )
        total = covered.agg(F.approx_count_distinct(F.xxhash64("host", "path"))).first()[0]
        share = int((1 << 30) * min(1.0, sample / max(1, total)))
        labelled = covered.where(F.pmod(F.xxhash64("host", "path"), F.lit(1 << 30)) <= share).distinct()
    model = train(labelled, sizes)
    if model is None:
        learned = judged.withColumn("prediction", F.lit(0.0))
    else:
        learned = model.transform(judged.withColumn("ngrams", _ngrams(sizes)))
    verdict = F.coalesce("found.verdict", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    return learned.select(F.col("page").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
