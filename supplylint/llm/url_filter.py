"""Verdicts on URLs: stated rules first, boosted trees over lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut

#: At most so many labelled URLs train the model: those with the least hash.
TRAINING_URLS = 20_000
#: Words in host names of known advertising, adult, gambling, pharmacy and spam sites.
BAD_HOST_WORDS = "ads adult bets betting casino pills poker porn sex spam viagra xxx".split()

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SIGNS = _LOWER + "0123456789-._~/:?#&=%+"
_PRIOR_WEIGHT = 5.0
_LABELS = (1, 2, 3)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.org/en/``) that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    longest_first = sorted(set(rules), key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def labelled_by_host(urls: DataFrame, words: Sequence[str] = BAD_HOST_WORDS) -> DataFrame:
    """Label URLs (column ``url``) by their host: 1 if one of its parts between dots and
    hyphens is among ``words``, else 0."""
    host, _ = host_and_path(F.col("url"))
    return urls.select("url", F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words))).cast("int").alias("label"))


def _suffix(host: Column, labels: int) -> Column:
    """Hash of the last labels of a host name."""
    return F.xxhash64(F.lit(labels), F.substring_index(host, ".", -labels))


def lexical(url: Column) -> list[Column]:
    """Length, host length, depth, digit and hyphen ratios, parameter count and entropy."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_and_path(url)
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, sign: F.length(text) - F.length(F.translate(text, sign, ""))
    lower = F.translate(url, _UPPER, _LOWER)
    named = [count(lower, c) for c in _SIGNS]
    other = F.length(F.translate(lower, _SIGNS, ""))
    # The lambda binds the counts, so that each is computed once.
    entropy = F.aggregate(F.array(*named, other), F.lit(0.0), lambda total, n: total - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return [
        F.length(url), F.length(host), count(path, "/"), count(url, "0123456789") / size, count(host, "-") / F.greatest(F.length(host), F.lit(1)),
        F.when(query == "", 0).otherwise(count(query, "&") + 1), entropy,
    ]


class Model:
    """Fitted suffix statistics and trees; without both labels, a constant."""

    def __init__(self, rate: float = 0.0, suffixes: DataFrame | None = None, trees=None):
        self.rate, self.suffixes, self.trees = rate, suffixes, trees

    def features(self, urls: DataFrame) -> DataFrame:
        """Add the vector column ``__features``: lexical features, and for the last one,
        two and three labels of the host the share of bad URLs among labelled ones."""
        host, _ = host_and_path(F.col("url"))
        for n in _LABELS:
            # One short row per suffix of the bounded training sample: small at any input size.
            known = F.broadcast(self.suffixes.select(F.col("suffix").alias(f"__key{n}"), F.col("rate").alias(f"__rate{n}")))
            urls = urls.withColumn(f"__key{n}", _suffix(host, n)).join(known, f"__key{n}", "left").drop(f"__key{n}")
        rates = [F.coalesce(f"__rate{n}", F.lit(self.rate)) for n in _LABELS]
        values = F.array(*(c.cast("double") for c in [*lexical(F.col("url")), *rates]))
        return urls.withColumn("__features", array_to_vector(values)).drop(*(f"__rate{n}" for n in _LABELS))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``bad``, the probability (0 to 1) that a URL is bad; it replaces a column of
        that name.  All rows stay; a null URL counts as empty."""
        urls = urls.drop("bad")
        if self.trees is None:
            return urls.withColumn("bad", F.lit(self.rate))
        scored = self.trees.transform(self.features(urls))
        return scored.withColumn("bad", vector_to_array("__probability")[1]).drop("__features", "__raw", "__probability", "__class")


def fit(labelled: DataFrame, limit: int = TRAINING_URLS) -> Model:
    """Train on labelled URLs: columns ``url`` and ``label`` (1: bad, 0: good; others are ignored).

    Half of the ``limit`` rows with the least hash give the suffix statistics, the
    other half the trees, so that no URL's own label stands in its features."""
    order = F.xxhash64("url", F.lit("urls"))
    sample = cut(
        labelled.where(F.col("label").isin(0, 1)).select("url", "label", order.alias("__order")).orderBy("__order", "url", "label").limit(limit)
    )
    half = F.pmod(F.shiftright("__order", 8), F.lit(2))
    seen = {(r.half, r.label): r["count"] for r in sample.groupBy(half.alias("half"), "label").count().collect()}
    total, bad = sum(seen.values()), sum(n for (_, label), n in seen.items() if label)
    rate = bad / total if total else 0.0
    if not (seen.get((1, 0)) and seen.get((1, 1))):
        return Model(rate)
    host, _ = host_and_path(F.col("url"))
    ends = sample.where(half == 0).select(F.explode(F.array(*(_suffix(host, n) for n in _LABELS))).alias("suffix"), "label")
    smoothed = (F.sum("label") + _PRIOR_WEIGHT * rate) / (F.count("*") + _PRIOR_WEIGHT)
    model = Model(rate, cut(ends.groupBy("suffix").agg(smoothed.alias("rate"))))
    trees = GBTClassifier(labelCol="label", featuresCol="__features", predictionCol="__class", maxIter=20, maxDepth=4, stepSize=0.3, seed=5)
    trees.setRawPredictionCol("__raw").setProbabilityCol("__probability").setMinInstancesPerNode(5)
    model.trees = trees.fit(cut(model.features(sample.where(half == 1)).select("label", "__features").coalesce(2)))
    return model


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], model: Model) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest fitting rule decides, else the model: block from a probability of one
    half.  A null or malformed ``url`` has an empty host and path, which no rule fits.
    New columns replace those of the same name; repeated rows get the same verdict."""
    host, path = host_and_path(F.col("url"))
    pages = model.score(pages).withColumns({"host": host, "path": path})
    pages = pages.withColumn("rule", rule_for(F.col("host"), F.col("path"), [*allow, *block]))
    blocked = reduce(lambda a, b: a | b, (F.col("rule") == r for r in block), F.lit(False))
    verdict = F.when(F.col("rule").isNull(), F.when(F.col("bad") >= 0.5, "block").otherwise("allow")).when(blocked, "block").otherwise("allow")
    return pages.withColumn("verdict", verdict)
