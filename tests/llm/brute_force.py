"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tallydock.llm.queries import default_tokenizer


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(
    texts: Mapping[int, str | None],
) -> dict[int, tuple[int, int, bool]]:
    """Return ``n_shingles, component_id, kept`` by id, comparing all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = spaced_words(_ascii_lower(text))
        shingle_sets[doc_id] = (
            set(word_ngrams(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (src, dst)
        for (src, dst), overlap in overlaps.items()
        if 100 * overlap
        >= 75 * (len(shingle_sets[src]) + len(shingle_sets[dst]) - overlap)
    ]
    roots = find_connected_components(texts, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    }


def remove_repeated_ngrams(
    texts: Mapping[int, str | None], ngram_size: int = 20
) -> dict[int, list[str]]:
    """Return the words of each text that are not covered by a previously seen n-gram."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = spaced_words(texts[doc_id]), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return remaining_words


def contamination(
    texts: Mapping[int, str | None],
    items: Iterable[tuple[object, str | None]],
    ngram_size: int = 13,
) -> dict[int, tuple[int, set[int], set[str | None]]]:
    """Return each text's word count, matched word positions and matching benchmark item ids."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                inverted_index[ngram].add(None if item_id is None else str(item_id))
    lengths = set(map(len, inverted_index))
    results = {}
    for doc_id, text in texts.items():
        words = plain_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in inverted_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= inverted_index[ngram]
        results[doc_id] = len(words), hit_positions, item_ids
    return results


def token_ids(text: str | None) -> list[int]:
    """Encode the whole text directly with the tokenizer and append the end-of-text token id."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
