"""Plain Python versions of the corpus operators, one text at a time, for comparison."""

from __future__ import annotations

import re
import string
from collections import Counter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def text_counts(text: str | None) -> dict[str, int]:
    """Word, symbol and repeat counts of one text."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": repeated_lines, "n_repeat_words": len(repeated),
    }


def hits(text: str | None, items: dict, window: int = 13) -> tuple[int, int, list]:
    """Words of a text, how many lie in passages of items, and those items."""
    words = TERM.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for key, item in items.items():
        terms = TERM.findall((item or "").translate(LOWER))
        width = min(window, len(terms))
        wanted = {tuple(terms[i : i + width]) for i in range(len(terms) - width + 1)} if terms else set()
        for i in range(len(words) - width + 1):
            if width and tuple(words[i : i + width]) in wanted:
                hit.update(range(i, i + width))
                found.add(key)
    return len(words), len(hit), sorted(map(str, found))


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def components(texts: dict) -> dict:
    """The smallest key that each key reaches over pairs of at least four fifths overlap."""
    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


SECRETS = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, 0),
    ("hex", r"[0-9a-f]+", 0, 24, 0),
)


def secrets(text: str | None) -> list[str]:
    found = []
    for order, (kind, pattern, group, least, flags) in enumerate(SECRETS):
        for m in re.finditer(pattern, text or "", flags):
            if len(m[group]) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(found)]
