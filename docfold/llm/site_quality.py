"""Document quality from its text and from the site it comes from.

A classifier judges the text. Labelled documents of the same host, and of the same part of the
host, give a prior for it: hierarchical empirical Bayes shrinks the share of good documents of a path towards
that of its host, and a host's towards that of all, the more so the fewer labels there are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.session import materialize

FEATURES = ["capitals", "symbols", "exclamations", "digits", "variety", "word_length"]


def _share(text: Column, others: str) -> Column:
    """The share of characters left when ``others`` are removed."""
    return F.length(F.regexp_replace(text, others, "")) / F.greatest(F.length(text), F.lit(1))


def text_features(text: Column) -> list[Column]:
    """Shares and averages that tell prose from junk; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"[\x20\x09-\x0D]+")
    columns = [
        _share(text, r"[^\p{Lu}]+"),
        _share(text, r"[^#*$%&|<>]+"),
        _share(text, r"[^!]+"),
        _share(text, r"[^0-9]+"),
        F.log(F.size(F.array_distinct(words)).cast("double")) / F.greatest(F.log(F.size(words).cast("double")), F.lit(1.0)),
        F.log1p(F.length(text) / F.size(words)),
    ]
    return [c.alias(name) for c, name in zip(columns, FEATURES)]


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(0.001), F.least(F.lit(0.999), p))
    return F.log(p / (1 - p))


def site_priors(labelled: DataFrame, overall: float) -> DataFrame:
    """(host, path, prior): the shrunken share of good documents of every labelled path.

    ``labelled`` has doc_id, host, path and good (0 or 1); a document on several paths of a host counts once for the host. How strongly a host is drawn to the overall share follows
    from how much hosts differ: little difference means much shrinking.
    """
    labelled = materialize(labelled.select("doc_id", "host", "path", "good").where("host is not null"))
    paths = labelled.where("path is not null").groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    once = labelled.select("doc_id", "host", "good").distinct()
    hosts = materialize(once.groupBy("host").agg(F.sum("good").alias("host_good"), F.count("*").alias("host_n")))
    gap = (F.col("host_good") / F.col("host_n") - overall) ** 2
    noise = overall * (1 - overall)
    seen = hosts.where("host_n > 1").agg(F.sum(F.col("host_n") * gap).alias("gap"), F.count("*").alias("hosts"), F.sum("host_n").alias("n")).first()
    between = max(((seen.gap or 0.0) - noise * seen.hosts) / max(seen.n or 0, 1), noise / 1000)
    weight = max(noise / between - 1, 1.0)
    host_share = (F.col("host_good") + weight * overall) / (F.col("host_n") + weight)
    shares = hosts.select("host", host_share.alias("host_prior"))
    own = paths.join(shares, "host").select("host", "path", ((F.col("good") + weight * F.col("host_prior")) / (F.col("n") + weight)).alias("prior"))
    return own.unionByName(shares.select("host", F.lit(None).cast("string").alias("path"), F.col("host_prior").alias("prior")))


def site_quality(docs: DataFrame, sites: DataFrame, labels: DataFrame, max_docs: int = 6000, threshold: float = 0.5) -> DataFrame:
    """How likely each document is good, from its text and its site.

    ``docs`` has doc_id and text, ``sites`` doc_id, host and path (any number of rows per document; equal
    ones count once), ``labels`` doc_id and quality (1 good, 0 bad). The text classifier learns from at most
    ``max_docs`` labelled documents, the same ones on every run; the priors use all labels.

    Returns doc_id, text_score, site_prior, score and kept (score at least ``threshold``) for each row of ``docs``. A
    document on several sites is evidence for each of them, and its prior is the mean over those that have labels. A
    document without a site, or of a site without labels, has the overall share as its prior. Without labels of
    both kinds every score is the overall share, or 1 without any label. Null and empty texts are judged as texts without characters.
    """
    good = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") > 0).cast("int").alias("good"))
    overall = good.agg(F.avg("good")).first()[0]
    overall = 1.0 if overall is None else float(overall)
    if overall in (0.0, 1.0):
        score = F.lit(overall)
        return docs.select("doc_id", score.alias("text_score"), score.alias("site_prior"), score.alias("score"), (score >= threshold).alias("kept"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("good").cast("double").alias("label"), *text_features(F.col("text"))))
    model: LogisticRegressionModel = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.transform(sample))
    judged = model.transform(vectors.transform(docs.select("doc_id", *text_features(F.col("text")))))
    judged = judged.select("doc_id", vector_to_array("probability")[1].alias("text_score"))
    site = sites.where("doc_id is not null and host is not null").select("doc_id", "host", "path").distinct()
    priors = site_priors(good.join(site, "doc_id"), overall)
    exact = priors.where("path is not null").withColumnRenamed("prior", "path_prior")
    by_host = priors.where("path is null").select("host", F.col("prior").alias("host_prior"))
    known = site.join(exact, ["host", "path"], "left").join(by_host, "host")
    known = known.groupBy("doc_id").agg(F.avg(F.coalesce("path_prior", "host_prior")).alias("site_prior"))
    prior = F.coalesce("site_prior", F.lit(overall))
    odds = _log_odds(F.col("text_score")) + _log_odds(prior) - _log_odds(F.lit(overall))
    both = judged.join(known, "doc_id", "left").select("doc_id", "text_score", prior.alias("site_prior"), (1 / (1 + F.exp(-odds))).alias("score"))
    return both.withColumn("kept", F.col("score") >= threshold)
