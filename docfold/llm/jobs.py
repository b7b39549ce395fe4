"""The operators of this package, applied to a folder of tables.

Each job takes (spark, root), where root holds the tables as <name>.parquet, works
on all rows of its table and returns its result with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.bpe import encode_and_decode
from docfold.llm.credentials import find_credentials
from docfold.llm.graph_search import nearest_vectors
from docfold.llm.lexical_search import lexical_search
from docfold.llm.line_quality import fit_line_model, line_quality
from docfold.llm.packing import pack_documents
from docfold.llm.simhash import near_duplicates
from docfold.llm.site_quality import site_quality
from docfold.llm.source_divergence import source_divergence
from docfold.llm.substring_dedup import remove_repeated_passages
from docfold.llm.toxicity import fit_toxicity, toxicity
from docfold.llm.url_filter import Rule, fit_url_model, host_of, judge_urls, path_of

TOXIC_FROM = 0.3  # the score from which a document counts as toxic
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure the model on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and the terms that say so."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.terms")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256", "spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs = _table(spark, root, "documents")
    model = fit_line_model(docs, _table(spark, root, "labels"))
    return docs.select("doc_id", line_quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and its group of near copies."""
    return near_duplicates(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document, with digests of the ids and of the decoded text."""
    encoded = encode_and_decode(_table(spark, root, "documents"), tokenizer_path())
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _shown_document(url: Column) -> Column:
    """The id of the document a page shows: the number that ends its path, else null."""
    number = F.regexp_extract(path_of(url), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    return F.when(number != "", number).cast("bigint")


def site_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, from its text and from the site whose page shows it."""
    url = F.col("url")
    folder = F.regexp_extract(path_of(url), r"^(/[^/]*/)", 1)
    sites = _table(spark, root, "pages").select(_shown_document(url).alias("doc_id"), host_of(url).alias("host"), folder.alias("path"))
    return site_quality(_table(spark, root, "documents"), sites, _table(spark, root, "labels"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and else by a model of its text.

    The model learns from pages whose document is labelled: a page shows the document
    whose number ends its path. Low quality and toxic documents make their URL a bad one.
    """
    pages, labels = _table(spark, root, "pages"), _table(spark, root, "labels")
    shown = pages.select("url", _shown_document(F.col("url")).alias("doc_id"))
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    model = fit_url_model(shown.join(labels, "doc_id").select("url", bad.alias("bad")))
    return judge_urls(pages, URL_RULES, model)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, root, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their wording, and the terms each overuses."""
    return source_divergence(_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return lexical_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials: counts and a digest of the sure ones, and all spans as text."""
    found = find_credentials(_table(spark, root, "documents"))
    sure = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(as_text(sure).cast("binary"), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
