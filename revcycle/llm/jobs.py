"""The corpus operators applied to whole tables, one function of (spark, data_dir) each.

``data_dir`` holds ``documents``, ``benchmark``, ``pages`` and ``conversations``
as Parquet.  Results carry ids and digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import (
    conversations,
    decontamination,
    filter_audit,
    language_id,
    mixing,
    near_duplicates,
    ngram_scores,
    repeated_passages,
    search,
    sharding,
    simhash,
    warc,
)
from revcycle.session import new_workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards of nearly equal bytes."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_by_size(documents, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mix.where("round = 0").select("doc_id", "size", "source_size", "target", "taken")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer log contains, rendered as training text."""
    return conversations.render_conversations(_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontamination.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = language_id.train(documents.where("NOT held_out"))
    found = language_id.identify_languages(documents, model, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records read back."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), new_workspace(spark, "warc"))
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that recur in the corpus."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; one of each group is kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is in the corpus, by a trigram model with backoff."""
    return ngram_scores.score_documents(_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that close fingerprints link it to."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, for every order of applying them."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
