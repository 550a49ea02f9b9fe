"""The text operators applied to the text tables with their standard parameters.

Each query takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe import token_digests
from candela.llm.decontamination import contaminated
from candela.llm.packing import pack_documents
from candela.llm.passages import remove_repeated_passages
from candela.llm.pseudonyms import pseudonymise
from candela.llm.quality import judge_quality
from candela.llm.simhash import near_duplicates
from candela.llm.toxicity import fit_toxicity, score_toxicity
from candela.llm.url_rules import judge_urls
from candela.llm.vector_codes import encode_vectors, fit_codebooks, with_label_error
from candela.llm.vectors import whole_vectors
from candela.sources.tables import table_path

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PSEUDONYM_KEY = "candela"  # a published key protects nobody: give your own to ``pseudonymise``


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and quality verdict of every document."""
    return judge_quality(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, also with other numbers, names or units."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule that fits the URL of each page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, root, "pages"), rules)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return token_digests(_table(spark, root, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(_table(spark, root, "documents"), PSEUDONYM_KEY).select("doc_id", "text", "n_replaced")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages that repeat, and a digest of the rest."""
    left = remove_repeated_passages(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of 16 bytes for every vector, what it loses, and a digest of the codebooks."""
    vectors = whole_vectors(_table(spark, root, "embeddings"), "embedding")
    codebooks = fit_codebooks(vectors)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    digest = hashlib.sha256(",".join(map(str, codebooks.entries.flatten().tolist())).encode()).hexdigest()
    coded = with_label_error(encode_vectors(vectors, codebooks))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document, or of its pieces, in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, root, "documents"))
