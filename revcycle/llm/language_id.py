"""Label the languages of documents word by word.

A word's script first narrows the languages it can belong to.  How often each
remaining language uses the word and its first and last letters gives a score,
and a Viterbi pass with a penalty for every change of language turns the scores
of a document's words into spans.  The language with most words names the
document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.llm.words import PUNCTUATION, Words, hash_spans, slices, split_words

#: Different training texts for each language, about; a fixed random choice beyond.
TRAINING_DOCUMENTS = 5000
#: Table rows for each of the three features; with the number of languages it bounds the model's size.
BUCKETS = 1 << 16
AFFIX_BYTES = 4
#: Log-probability that a change of language within a document costs.
SWITCH_PENALTY = 8.0
#: A language uses a script if this share of its training words is in it.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
#: Text handled at once; every word has a score for each language.
_SCORED_BYTES = 2 << 20

#: First and last UTF-8 lead byte of each script's ranges.  Digits and symbols have none.
SCRIPT_LEAD_BYTES = {
    "latin": [(0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "armenian and hebrew": [(0xD4, 0xD7)],
    "arabic": [(0xD8, 0xDD)],
    "indic and thai": [(0xE0, 0xE0)],
    "georgian, ethiopic and khmer": [(0xE1, 0xE1)],
    "kana": [(0xE3, 0xE3)],
    "han": [(0xE4, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
_SCRIPT = np.zeros(256, np.int64)
for _number, _ranges in enumerate(SCRIPT_LEAD_BYTES.values(), 1):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1] = _number
SCRIPTS = len(SCRIPT_LEAD_BYTES) + 1


def word_features(words: Words) -> np.ndarray:
    """Table rows of each word: itself, its first and last bytes, and its script."""
    edge = np.minimum(words.ends - words.starts, AFFIX_BYTES)
    hashes = (
        words.hashes,
        hash_spans(words.data, words.starts, words.starts + edge),
        hash_spans(words.data, words.ends - edge, words.ends),
    )
    rows = [(h >> np.uint64(40)).astype(np.int64) % BUCKETS + n * BUCKETS for n, h in enumerate(hashes)]
    return np.stack([*rows, _SCRIPT[words.data[words.starts]] + 3 * BUCKETS])


@dataclass
class LanguageModel:
    """Log-probabilities of word features in each language, and the scripts that it uses."""

    languages: list[str]
    features: np.ndarray
    scripts: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of every word in every language, relative to the best one."""
        *rows, script = word_features(words)
        scores = sum(self.features[r] for r in rows) / len(rows)
        script = script - 3 * BUCKETS
        allowed = self.scripts[script]
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -30)
        scores[script == 0] = 0
        return scores - scores.max(axis=1, keepdims=True)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=_SCORED_BYTES):
        words = split_words(batch["text"], PUNCTUATION, lower=True)
        features = word_features(words)
        language = batch["lang"].dictionary_encode()
        of_word = language.indices.to_numpy()[words.document_of()]
        found, counts = np.unique(features * len(language.dictionary) + of_word, return_counts=True)
        feature, number = np.divmod(found, max(1, len(language.dictionary)))
        yield pa.RecordBatch.from_pydict({"lang": language.dictionary.take(pa.array(number)), "feature": feature, "n": counts})


def train(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without a language are left out.

    Languages with more than ``documents_per_language`` different texts give a
    random choice of about that many, the same in every run.  A repeated text
    counts once.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = {r.lang: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((3 * BUCKETS, 0), np.float32), np.zeros((SCRIPTS, 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)])
    chosen = labelled.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("lang", "text").distinct()
    counts = chosen.mapInArrow(_count_features, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    column = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(zero_copy_only=False))
    table = np.zeros((3 * BUCKETS + SCRIPTS, len(languages)))
    table[counts["feature"].to_numpy(), column] = counts["n"].to_numpy()
    features, scripts = table[: 3 * BUCKETS] + 0.5, table[3 * BUCKETS :]
    total = features[:BUCKETS].sum(axis=0)
    return LanguageModel(languages, np.log(features / total).astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word: Viterbi over many documents at once, the longest first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    total = np.zeros((len(order), scores.shape[1]))
    stays = np.empty(scores.shape, bool)
    best = np.empty(len(scores), np.int64)
    for step, n in enumerate(active):
        at, now = first[:n] + step, total[:n]
        top = now.argmax(axis=1)
        changed = now[np.arange(n), top][:, None] - penalty
        stays[at], best[at] = now >= changed, top
        np.maximum(now, changed, out=now)
        now += scores[at]
    label = total.argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = first[:n] + step, label[:n]
        labels[at] = now
        label[:n] = np.where(stays[at, now], now, best[at])
    return labels


def _labeller(model: LanguageModel, text_column: str, keep: list[str], penalty: float) -> Callable:
    languages = pa.array([*model.languages, UNDETERMINED], pa.string())

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, _SCORED_BYTES):
            words = split_words(batch[text_column], PUNCTUATION, lower=True)
            n, size, offsets = len(words.hashes), len(model.languages), words.offsets
            scores = model.scores(words)
            labels = best_path(scores, offsets, penalty)
            document = words.document_of()
            votes = np.bincount(document * size + labels, minlength=batch.num_rows * size).reshape(-1, size)
            chosen = votes.argmax(axis=1)
            sure = np.exp(scores[np.arange(n), chosen[document]]) / np.exp(scores).sum(axis=1)
            score = np.bincount(document, sure, batch.num_rows) / np.maximum(1, words.counts)
            lettered = batch["_lettered"].to_numpy(zero_copy_only=False).astype(bool)
            starts = np.flatnonzero(np.diff(labels, prepend=-1).astype(bool) | np.isin(np.arange(n), offsets))
            starts = starts[lettered[document[starts]]]
            ends = np.minimum(np.append(starts[1:], n), offsets[document[starts] + 1])
            begin = offsets[document[starts]]
            spans = pa.StructArray.from_arrays(
                [pa.array((starts - begin).astype(np.int32)), pa.array((ends - begin).astype(np.int32)), languages.take(pa.array(labels[starts]))],
                ["start", "end", "lang"],
            )
            at = np.searchsorted(document[starts], np.arange(batch.num_rows + 1)).astype(np.int32)
            added = {
                "lang_pred": languages.take(pa.array(np.where(lettered, chosen, size))),
                "lang_score": pa.array(np.where(lettered, score, 0.0)),
                "lang_spans": pa.ListArray.from_arrays(at, spans),
            }
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in keep} | added)

    return label


def has_letters(text_column: str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep: list[str] | None = None, text_column: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_spans`` (words from and to) to every document.

    The score is the average probability of the chosen language over the words.
    Documents without text or without a letter are ``und`` and score 0, as are
    all documents if the model knows no language.  Words in a script that no
    language uses could be any language's.  ``keep`` names the columns to return
    besides (all if not given); those with the added names are replaced.
    """
    names = ("lang_pred", "lang_score", "lang_spans")
    keep = [c for c in keep or documents.columns if c not in names]
    kinds = ("string", "double", "array<struct<start:int,end:int,lang:string>>")
    if not model.languages:
        values = (F.lit(UNDETERMINED), F.lit(0.0), F.array())
        return documents.select(*keep, *[v.cast(k).alias(n) for v, k, n in zip(values, kinds, names)])
    lettered = has_letters(text_column).alias("_lettered")
    prepared = documents.select(*dict.fromkeys([*keep, text_column]), lettered)
    added = T.StructType.fromDDL(", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    return prepared.mapInArrow(_labeller(model, text_column, keep, penalty), T.StructType([documents.schema[c] for c in keep] + added.fields))
