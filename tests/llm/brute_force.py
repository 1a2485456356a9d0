"""The text jobs worked out in plain Python, one document at a time, to compare
the distributed operators with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

UPPER = {c: c + 32 for c in range(65, 91)}
SPACES = " \t\n\x0b\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(UPPER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def contamination(docs: list[dict], items: list[dict], size: int = 10) -> set[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in items:
        w = word.findall(lower(item["text"]))
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item["item_id"]))
    out = set()
    for doc in docs:
        w, hit, found = word.findall(lower(doc["text"])), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_here
        out.add((doc["doc_id"], len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end), sorted."""
    text = text or ""
    return sorted([(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def measures(text: str | None) -> tuple:
    text = text or ""
    w = spaced_words(text)
    seen, dups = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            dups += line in seen
            seen.add(line)
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated)


def unrepeated(docs: list[dict], min_chars: int = 10) -> dict[int, tuple]:
    """For unique ids: lines, dropped lines, text that stays."""
    def key(line: str) -> str:
        return lower(line.strip(SPACES))

    holders = defaultdict(set)
    for doc in docs:
        for line in (doc["text"] or "").split("\n"):
            holders[key(line)].add(doc["doc_id"])
    out = {}
    for doc in docs:
        lines = (doc["text"] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc["doc_id"]]
        out[doc["doc_id"]] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    w = spaced_words(lower(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + shingle]).encode(), seed) for i in range(max(1, len(w) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int = 4) -> dict[int, int]:
    """The smallest id reachable from each id."""
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def word_baseline(docs: list[dict], held_out) -> dict[int, tuple]:
    """n_tokens, n_known, train_tokens, base_score; the end mark is a token."""
    counts = Counter()
    for doc in docs:
        if not held_out(doc["doc_id"]):
            counts.update([*spaced_words(lower(doc["text"])), None])
    total, distinct = sum(counts.values()), len(counts)
    out = {}
    for doc in docs:
        w = [*spaced_words(lower(doc["text"])), None]
        out[doc["doc_id"]] = (len(w), sum(counts[x] > 0 for x in w), total,
                              sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w))
    return out


def part(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n
