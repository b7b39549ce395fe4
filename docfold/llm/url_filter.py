"""Allow or block URLs: stated rules first, then gradient-boosted trees.

The trees see only the URL's text: length, depth, share of digits, entropy, number of
parameters, and how URLs with the same host suffix were labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.session import materialize

FEATURES = ["url_length", "host_length", "host_parts", "depth", "digit_share", "hyphens", "entropy", "parameters", "suffix_bad", "suffix_seen"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and paths that begin alike."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The rule with the longest host and path that fits, as a struct (rule, verdict), or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(host, path), named).otherwise(chosen)
    return chosen


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe the text of a URL; a null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c))) / length)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host_of(url)),
        "host_parts": F.size(F.split(host_of(url), r"\.")),
        "depth": F.size(F.split(path_of(url), "/")),
        "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": F.length(F.regexp_replace(url, "[^-]", "")),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^=]", "")),
    }


def suffix_of(url: Column) -> Column:
    """The last part of the host."""
    return F.substring_index(host_of(url), ".", -1)


@dataclass
class UrlModel:
    """Trees and the label counts of frequent host suffixes; no trees if there was nothing to learn.

    URLs are blocked from the chance ``block_from`` on; above 1 the trees block nothing.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    block_from: float = 0.5

    def score(self, urls: DataFrame, url: str) -> DataFrame:
        """``urls`` with bad_chance, the chance that the URL deserves blocking."""
        if self.trees is None:
            return urls.withColumn("bad_chance", F.lit(0.0))
        features = _with_features(urls, url, self.suffixes)
        return self.trees.transform(features).withColumn("bad_chance", vector_to_array("probability")[1]).select(*urls.columns, "bad_chance")


def _with_features(urls: DataFrame, url: str, suffixes: DataFrame) -> DataFrame:
    known = urls.withColumns(lexical_features(F.col(url))).withColumn("suffix", suffix_of(F.col(url)))
    known = known.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_bad": 0.0, "suffix_seen": 0.0})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def choose_cut(judged: list[tuple[float, bool]], least_share: float, least_urls: int) -> float:
    """The lowest chance from which on at least ``least_share`` of the judged URLs are bad; 2 if there is none."""
    cut, bad = 2.0, 0
    ordered = sorted(judged, reverse=True)
    for n, (chance, is_bad) in enumerate(ordered, 1):
        bad += is_bad
        last_of_chance = n == len(ordered) or ordered[n][0] < chance
        if last_of_chance and n >= least_urls and bad >= least_share * n:
            cut = chance
    return cut


def fit_url_model(labelled: DataFrame, max_urls: int = 20_000, trees: int = 10, depth: int = 3) -> UrlModel:
    """Train on labelled URLs: url, and bad (true for those to block).

    Learns from at most ``max_urls`` of them, the same ones on every run; so the suffix table, which is sent
    to every executor, has at most that many rows. With labels of one kind only there is no model.

    A fifth of them is kept out of training to choose from which chance on URLs are blocked: two thirds of those
    blocked must be bad. Where the text of a URL tells nothing, the trees then block nothing.
    """
    sample = materialize(labelled.where("url is not null and bad is not null").orderBy(F.xxhash64("url"), "url", "bad").limit(max_urls))
    kept_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    held, sample = sample.where(kept_out), sample.where(~kept_out)
    if sample.select("bad").distinct().count() < 2:
        return UrlModel(None, None)
    bad = F.col("bad").cast("double")
    rate = sample.agg(F.avg(bad)).first()[0]
    suffixes = materialize(
        sample.groupBy(suffix_of(F.col("url")).alias("suffix")).agg(
            ((F.sum(bad) + 20 * rate) / (F.count("*") + 20)).alias("suffix_bad"), F.log1p(F.count("*").cast("double")).alias("suffix_seen")
        )
    )
    training = _with_features(sample, "url", suffixes).select("features", bad.alias("label"))
    model = UrlModel(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(training), suffixes)
    judged = [(r.bad_chance, r.bad) for r in model.score(held, "url").select("bad_chance", "bad").collect()]
    model.block_from = choose_cut(judged, least_share=2 / 3, least_urls=10)
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Host, path, the rule that applies and a verdict for each page.

    ``pages`` has page_id and url; other columns are left out. The longest fitting rule decides. Where
    none fits, a URL is blocked if the model gives it a high enough chance to be
    bad. Null URLs and those without ``://`` have an empty host and path. Repeated rows stay.
    """
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    parts = model.score(pages.select("page_id", "url"), "url").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad_chance"
    )
    by_model = F.when(F.col("bad_chance") >= model.block_from, "block").otherwise("allow")
    return parts.withColumn("applied", rule).select(
        "page_id", "host", "path", "applied.rule", F.coalesce("applied.verdict", by_model).alias("verdict"), "bad_chance"
    )
