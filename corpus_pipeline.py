"""From raw documents to token ids: filter, de-duplicate, decontaminate, pseudonymise and encode.

Each stage takes the documents that the stage before it kept. ``run`` writes the
result of every stage as Parquet under the session's shared folder and reads it
again, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe import token_digests
from candela.llm.decontamination import contaminated
from candela.llm.pseudonyms import pseudonymise
from candela.llm.quality import judge_quality
from candela.llm.queries import PSEUDONYM_KEY
from candela.llm.simhash import near_duplicates
from candela.llm.text import broadcast_if_small, stored
from candela.session import work_dir
from candela.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, which rows share only if they are equal in all that the filters look at."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text", "lang"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't in the first column of ``keys``, as they were."""
    keys = stored(keys.toDF("row_key").distinct())
    return _keyed(docs).join(broadcast_if_small(keys), "row_key", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts don't."""
    return _without(docs, judge_quality(_keyed(docs), "row_key").where(~F.col("kept")).select("doc_id"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; a row that occurs several times stays once.

    Null and empty texts are copies of each other. A document without an id stays only if no copy has one.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key").alias("doc_id")
    groups = stored(near_duplicates(_keyed(docs).select(name, "text")).select("doc_id.row_key", (F.col("doc_id") == F.col("component_id")).alias("first")))
    again = broadcast_if_small(stored(groups.where("first").groupBy("row_key").count().where("count > 1").select("row_key")))
    firsts = _keyed(_without(docs, groups.where("not first").select("row_key")))
    once = firsts.join(again, "row_key", "left_anti").unionByName(firsts.join(again, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return once.select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items. Null and empty texts hold none."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, contaminated(_keyed(docs), items, "row_key").select("doc_id"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, row by row, with pseudonyms for personal data."""
    return pseudonymise(docs, PSEUDONYM_KEY).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, with their number and digests. A null text counts as empty."""
    return token_digests(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", replace_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
