"""Runs against a search of every period and place; texts are made up."""

import numpy as np
from tillwise.llm.periodic import CommonExtensions, find_runs


def plain_runs(words):
    """Every period at every place, word by word."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(24, 3 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def made_up_texts(rng):
    yield from (np.array(x, np.int64) for x in ([], [1], [5] * 23, [5] * 24, [5] * 400, [1, 2] * 12, [1, 2, 3] * 8 + [1], list(range(100)), [0] * 30 + [1] + [0] * 30))
    for _ in range(150):
        parts = []
        for _ in range(rng.integers(1, 5)):
            block = rng.integers(0, rng.integers(1, 9), rng.integers(1, 40))
            parts += [rng.integers(0, 3, rng.integers(0, 30)), np.tile(block, rng.integers(1, 9))[:rng.integers(1, 200)]]
        yield np.concatenate(parts)


def test_common_extensions_equal_a_plain_comparison():
    rng = np.random.default_rng(1)
    for text in made_up_texts(rng):
        if len(text) < 2:
            continue
        i, j = np.sort(rng.integers(0, len(text), (2, 200)), axis=0)
        i, j = i[i < j], j[i < j]
        want = [next((d for d in range(len(text) - b) if text[a + d] != text[b + d]), len(text) - b) for a, b in zip(i, j)]
        assert CommonExtensions(text)(i, j).tolist() == want


def test_runs_equal_a_search_of_every_period():
    texts = list(made_up_texts(np.random.default_rng(2)))
    for part in (texts, *([t] for t in texts[:9])):
        found = find_runs(part)
        for text, runs in zip(part, found):
            assert [(s, q, n) for s, n, q in runs.tolist()] == plain_runs(text.tolist())
    assert find_runs([]) == []
