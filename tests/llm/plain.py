"""Plain single-machine versions of the corpus operators that the tests compare with."""

from __future__ import annotations

import collections
import hashlib
import math
import re

SPACE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def duplicates(rows):
    """(id, keep_id, group_size, kept, sha256) per (id, text)."""
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(UPPER)].append(doc_id)
    out = []
    for doc_id, text in rows:
        own = groups[(text or "").translate(UPPER)]
        out.append((doc_id, max(own), len(own), doc_id == max(own), digest((text or "").translate(UPPER))))
    return sorted(out)


def near_components(rows, n=5, percent=80):
    """(id, n_grams, component_id) by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        w = words((text or "").translate(UPPER))
        size = min(n, len(w))
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
    root = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            if root[a] != root[b] and sets[a]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((root[a], root[b]))
                    root = {d: low if r == high else r for d, r in root.items()}
    return sorted((d, len(sets[d]), root[d]) for d in sets)


def common_lines(rows, least_documents=10, least_length=1):
    """(id, n_lines, n_dropped, kept text)."""
    found = collections.Counter()
    key = lambda line: line.strip(SPACE).translate(UPPER)
    for _, text in rows:
        found.update({key(line) for line in (text or "").split("\n")})
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or found[key(x)] < least_documents]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def repeated_windows(rows, length=35):
    """(id, n_words, n_removed, kept words joined)."""
    starts = collections.Counter()
    split = [(doc_id, words(text)) for doc_id, text in rows]
    for _, w in split:
        starts.update(tuple(w[i : i + length]) for i in range(len(w) - length + 1))
    out = []
    for doc_id, w in split:
        cut = [False] * len(w)
        for i in range(len(w) - length + 1):
            if starts[tuple(w[i : i + length])] > 1:
                cut[i : i + length] = [True] * length
        kept = [x for x, gone in zip(w, cut) if not gone]
        out.append((doc_id, len(w), sum(cut), " ".join(kept)))
    return sorted(out)


def neighbours(vectors, queries, k=5):
    """(query, rank, id, score) by comparing every query with every vector."""
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    vectors = {i: v for i, v in vectors if good(v)}
    out = []
    for q in queries:
        if q in vectors:
            a = vectors[q]
            scored = []
            for i, b in vectors.items():
                if i != q:
                    dot = math.fsum(x * y for x, y in zip(a, b))
                    scored.append((-dot / math.sqrt(math.fsum(x * x for x in a)) / math.sqrt(math.fsum(x * x for x in b)), i))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def targets(sizes, weights=(5, 2, 1), most=3):
    """Target per source by resharing the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d *= 1 + i % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the base kinds, by start and kind."""
    found = []
    for number, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"[^0-9]", "", m[0])
            if kind == "ip" and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), number, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def divergence(rows, least_documents=10, most_terms=10):
    """Distances of sources and their marking words, by the definition, from (text, lang, source)."""
    rows = [tuple(value or "" for value in row) for row in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER)) for text, _, _ in rows]
    result = []
    for lang in {lang for _, lang, _ in rows}:
        mine = [(source, words) for (_, of, source), words in zip(rows, terms) if of == lang]
        held = collections.Counter(word for _, words in mine for word in set(words))
        kept = [word for word, n in held.items() if n >= least_documents]
        groups = {source: collections.Counter() for source, _ in mine}
        for source, words in mine:
            groups[source].update(word for word in words if held[word] >= least_documents)
        total = sum(groups.values(), collections.Counter())
        share = lambda counts, word: 1 + 1_000_000_000 * (counts[word] + 2) // (sum(counts.values()) + 2 * len(kept))
        distance = lambda p, q: (p - q) ** 2 // (p + q)
        for source, counts in groups.items():
            pairs = [(other, sum(distance(share(counts, word), share(groups[other], word)) for word in kept)) for other in groups if other != source]
            above = [word for word in kept if counts[word] and share(counts, word) > share(total, word)]
            marks = [(word, distance(share(counts, word), share(total, word))) for word in above]
            for part, items in (("pair", pairs), ("term", marks)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                ranked = [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)]
                result += ranked if part == "pair" else ranked[:most_terms]
    return sorted(result)


def ranked_search(rows, queries, k=50):
    """(query id, rank, id, score) by scoring every (id, text) for every (query id, text)."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    docs = [(doc_id, collections.Counter(terms(text))) for doc_id, text in rows if terms(text)]
    n_words, held = sum(sum(counts.values()) for _, counts in docs), collections.Counter(term for _, counts in docs for term in counts)
    result = []
    for query, text in queries:
        weights = {term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[term] + 1))) for term in set(terms(text))}
        scored = []
        for doc_id, counts in docs:
            m = 50 + 50 * sum(counts.values()) * len(docs) // n_words
            score = sum(weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m)) for term, weight in weights.items())
            scored += [(-score, doc_id)] if score > 0 else []
        result += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)
