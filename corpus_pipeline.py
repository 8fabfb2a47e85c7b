"""From raw documents to shards of training text.

``run(spark, data_dir)`` takes ``documents`` through five stages: documents
without letters go, one document of each near-duplicate group stays, documents
that repeat the benchmark go, the sources are mixed to their target weights, and
the mix is dealt into shards of equal size.  Every stage is written to the
session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import decontamination, language_id, mixing, near_duplicates, sharding
from revcycle.session import new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters; the model learns from the labelled ones.

    Where no document is labelled, no language can be told, and all with letters stay.
    """
    model = language_id.train(docs.where(F.col("lang") != language_id.UNDETERMINED))
    if not model.languages:
        return docs.where(language_id.has_letters("text"))
    found = language_id.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once if its row is repeated.

    Documents without an id are in no group and all stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share; a document that is taken again is repeated."""
    mix = mixing.mix_sources(docs).where("words > 0").withColumn("text", mixing.taken_text())
    return mix.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return sharding.shard_by_size(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus made from the ``documents`` table."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
