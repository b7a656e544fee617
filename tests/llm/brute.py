"""Plain-Python statements of what the operators return, for small inputs.

Each takes ``[(doc_id, text), ...]`` with null texts allowed.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact(docs):
    groups = defaultdict(list)
    for doc, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    return {(doc, min(g)[1], len(g), doc == min(g)[1], sha(body)) for body, g in groups.items() for _, doc in g}


def near(docs, words, percent):
    sets = {}
    for doc, text in docs:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        n = min(words, len(w))
        sets[doc] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for doc, s in sets.items():
        for shingle in s:
            holders[shingle].append(doc)
    pairs = {p for h in holders.values() for p in combinations(sorted(h), 2)}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {(doc, len(s), find(doc), doc == find(doc)) for doc, s in sets.items()}


def passages(docs, window=50):
    words = {doc: WORD.findall(text or "") for doc, text in docs}
    earliest = {}
    for doc in sorted(words):
        for k in range(len(words[doc]) - window + 1):
            earliest.setdefault(tuple(words[doc][k:k + window]), doc)
    out = set()
    for doc, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if earliest[tuple(w[k:k + window])] < doc:
                gone.update(range(k, k + window))
        out.add((doc, len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    return out


SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def secrets(docs):
    out = set()
    for doc, text in docs:
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "", re.A)
                      if len(m[group]) >= least]
        told = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        out.add((doc, *(sum(s[2] == kind for s in spans) for kind in SECRETS), told))
    return out


def leaks(docs, items, threshold=0.8):
    def shingles(text):
        w = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)}

    wanted = [(item, shingles(text)) for item, text in items]
    held = [(doc, shingles(text)) for doc, text in docs]
    return {(doc, item) for doc, s in held for item, i in wanted if i and len(i & s) >= threshold * len(i) - 1e-9}


def token_rows(docs, encode):
    """``encode`` gives the ids of a text; rows as read back from the files, in id order."""
    out, start = [], 0
    for doc, text in sorted(docs):
        ids = [*encode(text or ""), 1]
        out.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return set(out)
