"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from itertools import combinations
from math import log10


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def sliding_windows(items, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def text_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def cluster_by_jaccard(
    texts: dict[int, str | None], shingle: int, percent: int
) -> dict[int, tuple]:
    """Return the shingle set size, connected component and degree for each document."""
    words = {doc_id: lower_words(text) for doc_id, text in texts.items()}
    shingle_sets = {
        i: set(sliding_windows(tokens, min(shingle, len(tokens)))) - {()}
        for i, tokens in words.items()
    }
    components, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            low, high = sorted([components[left], components[right]])
            components = {
                i: low if label == high else label for i, label in components.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in texts
    }


def count_ngrams(texts, order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(lower_words, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(sliding_windows(words, size))
    return counts


def backoff_score(
    text: str | None,
    counts: Counter,
    held_out_counts: Counter,
    order: int,
    alpha: float,
):
    def count(ngram: tuple) -> int:
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1])
            if count(ngram)
            else alpha * score(ngram[1:])
        )

    words = lower_words(text)
    ngrams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    return sum(log10(score(ngram)) for ngram in ngrams)


def min_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous_column[row] + (symbol != pattern_symbol)
            column.append(
                min(substitution_cost, previous_column[row + 1] + 1, column[-1] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
