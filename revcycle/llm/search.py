"""Rank all documents for many search texts at once.

Documents are cut into blocks, and each block has one list of documents for each
of its terms.  The terms are divided among owners by how many documents hold
them.  Search texts travel in bundles: one bundle for each block and batch of
texts, carrying the scores that its documents have so far.  It visits the owners
of rare terms first, so it carries few scores until its last stop, where the
best documents of the block are picked.  Scores are integers, so the order of
adding them up does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.words import PUNCTUATION, slices, split_words
from revcycle.session import new_workspace

BEST = 10
#: Documents in a block and texts in a batch; their product bounds the scores held at once.
BLOCK_ROWS, BATCH_ROWS = 4096, 256
#: Each owner but the last has the terms that so large a share of the documents holds at most.
OWNER_SHARES = (1 / 64, 1 / 8)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def term_lists(texts: DataFrame, id_column: str, block_rows: int) -> DataFrame:
    """For each block of rows and term in it: the rows that hold it (``rows``) and how often (``counts``).

    Terms are 64-bit hashes.  One row per block without a term holds the ``ids``
    of its rows and their numbers of terms, repeats included, as ``counts``.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for large in slices(batches):
            for at in range(0, large.num_rows, block_rows):
                batch = large.slice(at, block_rows)
                words = split_words(batch["text"], PUNCTUATION, lower=True)
                order = np.argsort(words.hashes, kind="stable")
                terms, rows = words.hashes[order], words.document_of()[order].astype(np.int32)
                new_term = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
                first = np.flatnonzero(new_term | np.append(True, rows[1:] != rows[:-1])[: len(terms)])
                counts = np.diff(first, append=len(terms))
                starts = np.flatnonzero(new_term[first])
                ids = batch[id_column]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * (len(starts) + 1), pa.int64()),
                        pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(terms[first[starts]].view(np.int64))]),
                        _lists(np.append(np.empty(0, np.int32), rows[first]).astype(np.int32), np.append(0, starts)),
                        _lists(np.append(words.counts, counts).astype(np.int64), np.append(0, starts + batch.num_rows)),
                        pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * (len(starts) + 1), pa.int32()), ids),
                    ],
                    ["block", "term", "rows", "counts", "ids"],
                )
                block += 1

    kept = texts.select(id_column, "text")
    return kept.mapInArrow(index, f"block long, term long, rows array<int>, counts array<long>, ids array<{kept.schema[0].dataType.simpleString()}>")


def _cells(table: pa.Table, column: str) -> list[np.ndarray]:
    """The lists of a column as arrays."""
    return [row.values.to_numpy(zero_copy_only=False) for chunk in table[column].chunks for row in chunk]


def visit_owner(documents: int, terms: int, best: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add what an owner's terms contribute to a bundle; at the last stop keep each text's ``best`` documents.

    ``documents`` is the number of documents with a term, ``terms`` that of all their terms.
    """

    def visit(bundle: pa.Table, owned: pa.Table) -> pa.Table:
        lengths, texts, rows, scores = (_cells(bundle, c)[0] for c in ("lengths", "texts", "rows", "scores"))
        holders = _cells(owned, "texts")
        total = np.zeros((1 + max([-1, *texts[-1:], *(h[-1] for h in holders)]), len(lengths)), np.int64)
        total[texts, rows] = scores
        damping = 8 * (10 + 90 * lengths * documents // max(terms, 1))
        for weight, held_by, where, counts in zip(owned["weight"].to_pylist(), holders, _cells(owned, "rows"), _cells(owned, "counts")):
            total[np.ix_(held_by, where)] += weight * (1_000_000_000 * counts // (1000 * counts + damping[where]))
        texts, rows = np.nonzero(total)
        scores = total[texts, rows]
        if best is not None:
            ids = bundle["ids"].chunk(0)[0].values
            places = pc.rank(ids, "ascending", null_placement="at_end", tiebreaker="first").to_numpy()[rows]
            order = np.lexsort((places, -scores, texts))
            starts = np.searchsorted(texts, texts)
            order = order[np.arange(len(order)) - starts < best]
            texts, rows, scores = texts[order], rows[order], scores[order]
        for name, values, kind in (("texts", texts, np.int32), ("rows", rows, np.int32), ("scores", scores, np.int64)):
            bundle = bundle.set_column(bundle.column_names.index(name), name, _lists(values.astype(kind), np.zeros(1, np.int64)))
        return bundle

    return visit


def rank_documents(documents: DataFrame, texts: DataFrame, text_id: str = "item_id", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each search text: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of digits, letters a-z in either case and characters beyond
    ASCII.  Rare terms weigh more, repeats count less and less, and so do terms
    of long documents; a term that a text repeats counts once.  Equal scores are
    ranked by id, missing ids last.  Texts without terms or without any matching
    document have no rows.  Rows that share an id are ranked each on its own, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "search")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    index = stored(term_lists(documents, "doc_id", BLOCK_ROWS), "documents")
    asked = stored(term_lists(texts, text_id, BATCH_ROWS), "texts").withColumnsRenamed({"block": "batch", "rows": "texts"})
    lengths = index.where("term IS NULL").select(F.explode("counts").alias("n"))
    with_terms, terms = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    asked_terms = asked.where("term IS NOT NULL").select("batch", "term", "texts")
    held = index.join(asked_terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum(F.size("rows")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * with_terms + 2) / (2.0 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * with_terms).cast("int") for share in OWNER_SHARES)
    owned = stored(asked_terms.join(held, "term").select("batch", "term", "texts", weight.alias("weight"), owner.alias("owner")), "owned")

    none = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("texts", "int"), ("rows", "int"), ("scores", "long"))]
    batches = asked.where("term IS NULL").select("batch", F.col("ids").alias("text_ids"))
    bundles = index.where("term IS NULL").select("block", "ids", F.col("counts").alias("lengths")).crossJoin(batches.select("batch")).select("*", *none)
    key = ["batch", "block"]
    for number in range(len(OWNER_SHARES) + 1):
        lists = index.join(owned.where(F.col("owner") == number), "term").select(*[F.col(c).alias(c) for c in (*key, "weight", "texts", "rows", "counts")])
        visit = visit_owner(with_terms, terms, best if number == len(OWNER_SHARES) else None)
        bundles = bundles.groupBy(*key).cogroup(lists.groupBy(*key)).applyInArrow(visit, bundles.schema)
    found = bundles.select("batch", "ids", F.explode(F.arrays_zip("texts", "rows", "scores")).alias("hit"))
    found = found.select("batch", "hit.texts", F.get("ids", F.col("hit.rows")).alias("doc_id"), F.col("hit.scores").alias("score"))
    ranking = Window.partitionBy("batch", "texts").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= best)
    return ranked.join(batches, "batch").select(F.get("text_ids", F.col("texts")).alias(text_id), "rank", "doc_id", "score")
