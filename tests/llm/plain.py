"""Plain Python versions of what the text operators return, for small inputs."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def jaccard_fifths(a: frozenset, b: frozenset) -> bool:
    """Whether two sets are four fifths alike."""
    return bool(a) and 5 * len(a & b) >= 4 * len(a | b)


def shingles(words: tuple, n: int) -> frozenset:
    return frozenset(words[i : i + n] for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def components(texts: dict[int, str | None], n: int) -> dict[int, int]:
    sets = {i: shingles(tuple(w.lower() for w in WORD.findall(t or "")), n) for i, t in texts.items()}
    first = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and jaccard_fifths(sets[i], sets[j]) and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = {k: low if v == high else v for k, v in first.items()}
    return first


def without_passages(texts: dict[int, str | None], window: int) -> dict[int, list[str]]:
    seen: dict[tuple, int] = {}
    left = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k : k + window]), i) < i:
                gone.update(range(k, k + window))
        left[i] = [w for k, w in enumerate(words) if k not in gone]
    return left


def without_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    before: list[frozenset] = []
    left: dict[int, str | None] = {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            own = shingles(tuple(WORD.findall(line)), 5)
            if not any(jaccard_fifths(own, other) for other in before):
                kept.append(line)
            if own:
                before.append(own)
        left[i] = None if texts[i] is None else "\n".join(kept)
    return left


def repeated_words(words: list[str], n: int = 5) -> int:
    windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len({k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + n)})
