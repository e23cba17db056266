"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def compute_text_metrics(text):
    tokens = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        for offset in range(3)
        if trigram_counts[trigram] > 1
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def max_window_entropy(text, width):
    return max(
        -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )
        for window in sliding_windows(text, width)
    )


def remove_duplicate_spans(sequences, width, within_documents):
    """Yield the retained tokens and the maximal removed spans for each sequence, in order."""
    seen = set()
    for tokens in sequences:
        duplicate_mask, windows = [False] * len(tokens), sliding_windows(tokens, width)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = [True] * width
            if within_documents:
                seen.add(window)
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_tokens = [
            token
            for token, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]
        yield retained_tokens, [(run[0], run[-1] + 1) for run in runs]


def shingle_set(tokens, width=5):
    return (
        set(sliding_windows(tuple(tokens), min(width, len(tokens))))
        if tokens
        else set()
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_groups(texts, threshold_percent):
    shingle_sets = [
        shingle_set((text or "").encode().lower().split()) for text in texts
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * len(left | right)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def find_benchmark_leaks(texts, items):
    def extract_shingles(text):
        return shingle_set(re.findall(r"[^\W_]+", (text or "").lower()))

    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(extract_shingles, texts))
        for item_id, item_shingles in enumerate(map(extract_shingles, items))
        if item_shingles
        and 10 * len(item_shingles & doc_shingles) >= 8 * len(item_shingles)
    ]
