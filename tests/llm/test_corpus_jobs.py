"""Sharding, mixing, chats, languages, fingerprints, archives and the pipeline."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revcycle.llm import conversations, fingerprints, language_id, mixing, sharding, warc
from revcycle.session import new_workspace


def test_shards_are_even_and_gapless_with_a_third_of_rows_equal(spark):
    rows = [(i, "same text" if i % 3 == 0 else None if i % 50 == 1 else f"text {i} " * (i % 40), "old") for i in range(6000)]
    shards = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 8).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == 6000 and len(sizes) == 8 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    for _, shard in shards.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert shards[shards.text != "same text"].dropna().groupby("text")["shard"].nunique().max() == 1
    assert sharding.shard_by_size(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def shared_out(sizes: dict, weights=(5, 2, 1), limit=3) -> dict:
    """Targets by sharing again and again what full sources leave."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, left, total = {}, set(sizes), sum(sizes.values())
    while left:
        share = (total - sum(targets.values())) / sum(weight[s] for s in left)
        full = {s for s in left if share * weight[s] > limit * sizes[s]}
        targets |= {s: limit * sizes[s] for s in full} if full else {s: share * weight[s] for s in left}
        left -= full or left
    return targets


def test_mix_meets_targets_to_the_word(spark):
    rows = [(i, ("b", None, "a", "hot", "hot", "tiny")[i % 6] if i < 900 else "hot", "w " * (i % 37), 1) for i in range(1500)]
    rows = [r for r in rows if r[1] != "tiny" or r[0] < 60] + [(5000, "a", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    mix = mixing.mix_sources(docs, outputs=4).cache()
    sizes, taken, output = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    for row in mix.collect():
        taken[row.source] += row.words
        output[row.output] += row.words
        assert row.target == pytest.approx(shared_out(sizes)[row.source])
    assert all(abs(taken[s] - t) <= 1 for s, t in shared_out(sizes).items())
    assert {r.doc_id for r in mix.collect()} == {r[0] for r in rows}
    assert mix.where("words > 0").groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert max(output[o] for o in range(4)) < 1.2 * min(output[o] for o in range(4))
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(3), outputs=4).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_tells_documents_without_or_with_equal_ids_apart(spark):
    rows = [(None if i % 3 == 0 else 7, "ab"[i % 2], "w " * (i % 23)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix, again = (mixing.mix_sources(d).select("doc_id", "source", "size", "words", "taken", "round", "output").toPandas() for d in (docs, docs.repartition(5)))
    first = mix[mix["round"] == 0]
    assert len(first) == len(rows) and sorted(first["size"]) == sorted(i % 23 for i in range(600))
    assert first["taken"].sum() == mix["words"].sum()
    assert sorted(map(str, mix.values.tolist())) == sorted(map(str, again.values.tolist()))


def test_only_maximal_conversations_are_rendered(spark):
    # Chat turns made up for this test.
    chats = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "no"], 6: [None], 7: ["x"] * 600}
    rows = [(c, t, "user" if t % 2 == 0 else None, text, 0) for c, turns in chats.items() for t, text in enumerate(turns)]
    rows += [rows[0], (None, 1, "user", "lost", 0), (8, None, "user", "no number", 0)]
    found = conversations.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int"))
    texts = {(r.conv_id, r.part): (r.n_turns, r.text) for r in found.collect()}
    assert {c for c, _ in texts} == {3, 5, 6, 7, 8}
    assert texts[3, 0] == (3, "<|user|>\nhi\n<|unknown|>\nhello\n<|user|>\nbye\n") and texts[6, 0] == (1, "<|user|>\n\n")
    assert [texts[7, p][0] for p in range(3)] == [256, 256, 88]


def test_language_path_is_the_best_one():
    random_ = np.random.default_rng(0)
    for _ in range(60):
        offsets = np.concatenate([[0], np.cumsum(random_.integers(0, 6, 4))])
        scores, penalty = random_.normal(size=(offsets[-1], 3)) * 3, float(random_.random() * 4)
        labels = language_id.best_path(scores, offsets, penalty)
        for a, b in itertools.pairwise(offsets):
            value = lambda path: scores[np.arange(a, b), list(path)].sum() - penalty * sum(x != y for x, y in itertools.pairwise(path))
            assert a == b or value(labels[a:b]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))))


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("lang_score", F.lit("old"))
    model = language_id.train(docs.where("doc_id % 5 <> 0"))
    found = language_id.identify_languages(docs.where("doc_id % 5 = 0"), model)
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 .. 7"), (3, ""), (4, "и это слово")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language_id.identify_languages(odd, model).collect()} == {1: True, 2: True, 3: True, 4: False}
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd, nothing).collect()} == {"und"}


def test_mixed_text_gets_spans(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {lang: docs.where((F.col("lang") == lang) & (F.length("text") > 500)).first().text.replace("|", " ").split()[:60] for lang in ("en", "fr")}
    mixed = spark.createDataFrame([(1, " ".join(texts["en"] + texts["fr"]))], "doc_id long, text string")
    spans = language_id.identify_languages(mixed, language_id.train(docs)).first().lang_spans
    assert [s.lang for s in spans] == ["en", "fr"] and abs(spans[0].end - 60) <= 5


def test_fingerprints(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(3000))
    pairs = [(long, long), (long, long[:2000] + "é" * 1000), (long, "other " * 300), ("", None), ("a", "b"), ("aé", "aè"), (long * 400, long * 400 + "x")]
    docs = spark.createDataFrame(pairs, "a string, b string").withColumns({"fa": fingerprints.fingerprint("a"), "fb": fingerprints.fingerprint("b")})
    rows = docs.withColumns({"near": fingerprints.likeness("fa", "fb"), "common": fingerprints.common_prefix("a", "b")}).collect()
    for row in rows:
        assert (row.fa == row.fb) == ((row.a or "") == (row.b or ""))
        assert row.common == len(os.path.commonprefix([(row.a or "").encode(), (row.b or "").encode()]))
    near = [r.near for r in rows]
    assert near[0] == near[3] == 1 and 0.3 < near[1] < 0.95 and near[2] < 0.1 and near[4] == 0 and near[6] > 0.95


def test_opposite_texts_of_a_regular_pattern_have_nothing_in_common(spark):
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    pair = spark.createDataFrame([(thue_morse, thue_morse.translate({97: 98, 98: 97}))], "a string, b string")
    row = pair.select(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"), fingerprints.common_prefix("a", "b")).first()
    assert row[0][:16] != row[1][:16] and row[2] == 0


def test_archives_round_trip_and_survive_damage(spark):
    rows = [(i, None if i == 3 else f"http://x/\r\n{i}", None if i == 4 else "same page " * 20 if i % 3 == 0 else f"<p>é {i}</p>" * (i + 1)) for i in range(60)]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), new_workspace(spark, "test-warc")
    archives = warc.write_archives(pages.withColumn("first_id", F.lit("old")).coalesce(1), folder)
    records = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(records) == 60 and warc.byte_gaps(warc.read_archives(archives), archives).count() == 0
    for page, _, html in rows:
        record = records[f"<urn:page:{page}>"]
        copy = page % 3 == 0 and page > 0
        assert record.payload_bytes == len((html or "").encode()) and record.record_type == ("revisit" if copy else "response")
        assert record.refers_to == ("<urn:page:0>" if copy else None) and (copy or record.payload.decode() == (html or ""))
    # Bytes are corrupted here on purpose: one flipped, a stretch cut out, junk put in front.
    biggest = archives.orderBy(F.desc("archive_bytes")).first().archive
    inside = sorted((r for r in records.values() if r.archive == biggest), key=lambda r: r.offset)
    path = biggest.removeprefix("file://")
    with open(path, "rb") as file:
        data = bytearray(file.read())
    data[inside[2].offset + 15] ^= 0xFF
    del data[inside[-3].offset + 4 : inside[-2].offset + 6]
    with open(path, "wb") as file:
        file.write(b"junk" + data)
    damaged = warc.archives_in(spark, folder)
    left = warc.read_archives(damaged)
    assert left.count() == 60 - 3 and warc.byte_gaps(left, damaged).count() == 3


def test_pipeline_keeps_clean_documents_and_deals_all(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.85 * docs.count() < kept.count() <= docs.count()
    shards = corpus_pipeline.run(spark, folder)
    assert shards.count() > 0 and shards.groupBy("shard").agg((F.max("slot") + 1 - F.count("*")).alias("gap")).where("gap <> 0").count() == 0


def test_lettered_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 .. 7", None), (3, None, None), (4, "и это", None), (5, "", None)]
    for label in (None, "und"):
        docs = spark.createDataFrame([*rows, (6, "more words", label)], "doc_id long, text string, lang string")
        assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4, 6}


def test_near_duplicate_removal_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "other words"), (None, "no id"), (None, None), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[3:7]], key=str)


def test_pages_that_share_an_id_give_a_record_each(spark):
    first, other = "first page " * 20, "other page " * 20
    rows = [(1, "u", first), (2, "u", first), (2, "u", other), (3, "u", first), (3, "u", first), (None, "u", first)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_workspace(spark, "test-warc"))
    found = [(r.record_id, r.refers_to, r.payload.decode()) for r in warc.read_archives(archives).collect()]
    name = "<urn:page:{}>".format
    copies = [(name(i), name(1), "") for i in (2, 3, 3)]
    assert sorted(found, key=str) == sorted([(name(1), None, first), (name(2), None, other), (name(None), None, first), *copies], key=str)


def test_repeated_texts_count_once_in_training(spark):
    rows = [("few words here", "en")] * 3000 + [("quelques mots", "fr"), ("encore des mots", "fr")]
    once = language_id.train(spark.createDataFrame(sorted(set(rows)), "text string, lang string"), 2)
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), 2)
    assert model.scripts.any(axis=0).all() and (model.features == once.features).all()
