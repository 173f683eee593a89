"""Plain single-machine versions of the corpus operators, straight from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log10

SPACES = "[^\x20\x09-\x0D]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(SPACES, text or "")


def rule_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of three."""
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    runs = Counter(zip(found, found[1:], found[2:]))
    inside = {i + k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(inside))


def kept_lines(texts: dict[int, str | None], least: int) -> dict[int, tuple[int, int, str]]:
    """Lines before dropping, lines dropped and a digest of the rest, for each document."""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    lines = {doc: (text or "").split("\n") for doc, text in texts.items()}
    seen = Counter(k for own in lines.values() for k in {key(x) for x in own} if k)
    out = {}
    for doc, own in lines.items():
        rest = [x for x in own if not key(x) or seen[key(x)] < least]
        out[doc] = len(own), len(own) - len(rest), hashlib.sha256("\n".join(rest).encode()).hexdigest()
    return out


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    found = words(lower(text or ""))
    return {tuple(found[k : k + width]) for k in range(max(len(found) - width, 0) + 1)} if found else set()


def components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """The least id that links lead to, comparing all pairs that share a shingle."""
    sets = {doc: shingles(text, width) for doc, text in texts.items()}
    holders = defaultdict(list)
    for doc, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc)
    common = Counter(pair for docs in holders.values() for pair in combinations(sorted(docs), 2))
    least = {doc: doc for doc in texts}

    def top(doc: int) -> int:
        while least[doc] != doc:
            doc = least[doc]
        return doc

    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((top(a), top(b)))
            least[b] = a
    return {doc: top(doc) for doc in texts}


def benchmark_hits(texts: dict[int, str | None], items: dict[int, str | None], width: int) -> dict[int, tuple[int, int, list[str]]]:
    """Words, words hit and the items found, for each document."""
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for item, text in items.items():
        found = split(text)
        for k in range(max(len(found) - width, 0) + 1 if found else 0):
            windows[tuple(found[k : k + width])].add(str(item))
    lengths = {len(x) for x in windows}
    out = {}
    for doc, text in texts.items():
        found, hit, named = split(text), set(), set()
        for length in lengths:
            for k in range(len(found) - length + 1):
                if (window := tuple(found[k : k + length])) in windows:
                    hit |= set(range(k, k + length))
                    named |= windows[window]
        out[doc] = len(found), len(hit), sorted(named)
    return out


def unigram_scores(texts: dict[int, str | None], training: set[int]) -> dict[int, tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and the smoothed log10 probability of each text."""
    tokens = {doc: [*words(lower(text or "")), None] for doc, text in texts.items()}
    counts = Counter(token for doc in training for token in tokens[doc])
    total, kinds = sum(counts.values()), len(counts)
    return {doc: (len(own), sum(counts[t] > 0 for t in own), total,
                  sum(log10((counts[t] + 1) / (total + kinds + 1)) for t in own)) for doc, own in tokens.items()}
