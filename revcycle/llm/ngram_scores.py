"""Score documents with a stupid-backoff n-gram model of the whole corpus.

Documents are dealt into blocks.  Each block lists its distinct n-grams, packed
by hash range; a range adds up the counts of all blocks and sends every block
the totals of what it listed.  The block then scores its documents.  So the
count table is partitioned by hash and joined to the documents' n-grams, and an
n-gram moves once for each block, however often it occurs.

Lists are packed without loss: sorted n-grams as differences, small numbers in
few bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.words import mix, split_words

#: Words of the longest n-grams.
ORDER = 3
#: Each step to a shorter n-gram costs this factor.
BACKOFF = 0.4
#: Rarer n-grams count as unseen: the document itself holds one.
SEEN = 2
#: Text bytes in a block, about.
BLOCK_BYTES = 8 << 20
#: Text bytes whose n-grams fill a hash range, about.
RANGE_BYTES = 16 << 20
#: An n-gram's number has this many bits more than it takes to count all n-grams,
#: so fewer than one in 16 million shares its number with another, in a corpus of any size.
SPARE_BITS = 24


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, all their lowest bytes first, so that unused high bytes take no room."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _ngrams(text: pa.ChunkedArray, order: int, bits: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each document's first word, and place and number (from 1) of all n-grams by length."""
    words = split_words(text.combine_chunks(), lower=True)
    grams = [words.ngrams(n) for n in range(1, order + 1)]
    number = lambda hashes: np.maximum(mix(hashes) >> np.uint64(64 - bits), np.uint64(1))
    return words.offsets, [(at, number(hashes + np.uint64(n))) for n, (at, hashes) in enumerate(grams)]


def score_documents(documents: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` (natural log, summed over the words) of every document.

    A word's score is the count of the longest n-gram that ends in it and
    occurs at least twice in the corpus, divided by the count of that n-gram
    without its last word, times 0.4 for each word that was given up.  Single
    words are divided by the words of the corpus.  Words are cut at white space,
    A-Z in lower case.  Documents without words have score 0; rows with equal
    or null ids are scored each.  Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    bits = min(64, (order * size).bit_length() + SPARE_BITS)
    shift = np.uint64(bits - max(1, (size // RANGE_BYTES).bit_length()))
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def listed(offsets: np.ndarray, grams: list) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams and their counts; the number 0 stands for all words."""
        keys, counts = np.unique(np.concatenate([h for _, h in grams]), return_counts=True)
        return np.concatenate([[np.uint64(0)], keys]), np.concatenate([[offsets[-1]], counts])

    def request(group: pa.Table) -> pa.Table:
        keys, counts = listed(*_ngrams(group["text"], order, bits))
        part, starts = np.unique(keys >> shift, return_index=True)
        ends = np.append(starts[1:], len(keys))
        return pa.table({
            "part": part.astype(np.int64),
            "block": pa.array([group["block"][0].as_py()] * len(part), pa.int64()),
            "n": ends - starts,
            "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
            "counts": pa.array([_pack(counts[a:b]) for a, b in zip(starts, ends)], pa.binary()),
        })

    def add_up(group: pa.Table) -> pa.Table:
        sizes = group["n"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(k, n), dtype=np.uint64) for k, n in zip(group["keys"].to_pylist(), sizes)])
        counts = np.concatenate([_unpack(c, n) for c, n in zip(group["counts"].to_pylist(), sizes)])
        _, key = np.unique(keys, return_inverse=True)
        totals = np.bincount(key, counts)[key]
        return pa.table({
            "part": group["part"],
            "block": group["block"],
            "n": group["n"],
            "totals": pa.array([_pack(t) for t in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary()),
        })

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        offsets, grams = _ngrams(group["text"], order, bits)
        _, place = np.unique(np.concatenate([h for _, h in grams]), return_inverse=True)
        answers = answers.sort_by("part")
        totals = np.concatenate([_unpack(t, n) for t, n in zip(answers["totals"].to_pylist(), answers["n"].to_pylist())]).astype(float)
        n = int(offsets[-1])
        known = []
        for (at, _), found in zip(grams, np.split(totals[1:][place], np.cumsum([len(at) for at, _ in grams])[:-1])):
            counts = np.zeros(n)
            counts[at] = found
            known.append(counts)
        scores = np.log(np.maximum(known[0], 1) / max(totals[0], 1)) + (order - 1) * np.log(backoff)
        for length in range(2, order + 1):
            at = np.flatnonzero(known[length - 1] >= SEEN)
            ratio = known[length - 1][at] / known[length - 2][at]
            scores[at + length - 1] = np.log(ratio) + (order - length) * np.log(backoff)
        sums = np.diff(np.concatenate([[0], np.cumsum(scores)])[offsets])
        return pa.table({"doc_id": group["doc_id"], "n_words": np.diff(offsets), "log_score": sums})

    requests = blocked.groupBy("block").applyInArrow(request, "part long, block long, n long, keys binary, counts binary")
    answers = requests.groupBy("part").applyInArrow(add_up, "part long, block long, n long, totals binary")
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")
