"""Plain-Python statements of what the corpus operators return, for small tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text, lower=False):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER) if lower else text or "")


def benchmark_hits(docs, items, window):
    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        for k in range(max(1, len(w) - window + 1)) if w else []:
            windows[tuple(w[k : k + window])].add(item)
    found = {}
    for doc, text in docs:
        w, hit, met = cut(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[k : k + size])):
                    met |= items_here
                    hit.update(range(k, k + size))
        found[doc] = (len(w), len(hit), sorted(met))
    return found


def without_repeats(docs, window):
    starts = Counter(tuple(w[i : i + window]) for _, t in docs for w in [words(t)] for i in range(len(w) - window + 1))
    found = {}
    for doc, text in docs:
        w, gone = words(text), set()
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        found[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return found


def duplicate_groups(docs):
    sets, holders, parent = {}, defaultdict(list), {}
    for doc, text in docs:
        w = words(text, lower=True)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        parent[doc] = doc

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc in sorted(sets):
        for other, common in Counter(o for s in sets[doc] for o in holders[s]).items():
            if 100 * common >= 75 * (len(sets[doc]) + len(sets[other]) - common):
                low, high = sorted((root(doc), root(other)))
                parent[high] = low
        for s in sets[doc]:
            holders[s].append(doc)
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def backoff_scores(docs, order):
    texts = [(doc, words(text, lower=True)) for doc, text in docs]
    counts = Counter(tuple(w[i : i + n]) for _, w in texts for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total, found = sum(len(w) for _, w in texts), {}
    for doc, w in texts:
        score = 0.0
        for i in range(len(w)):
            n = next((n for n in range(min(order, i + 1), 1, -1) if counts[tuple(w[i - n + 1 : i + 1])] >= 2), 1)
            gram = tuple(w[i - n + 1 : i + 1])
            score += math.log(counts[gram] / (counts[gram[:-1]] if n > 1 else total)) + (order - n) * math.log(0.4)
        found[doc] = (len(w), score)
    return found
