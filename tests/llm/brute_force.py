"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def compute_text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag a base rule failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    fails_base_rule = len(tokens) < 10 or 100 * repeated_count > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        fails_base_rule,
    )


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(lower(text))
    shingles = (
        [
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    values: list[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each value to its connected component using pairwise Hamming distances."""
    components: list[set[int]] = []
    for value in set(values):
        adjacent = [
            component
            for component in components
            if any((value ^ other).bit_count() <= max_distance for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{value}.union(*adjacent)]
    return {
        value: members for members in map(frozenset, components) for value in members
    }


def find_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[tuple[int, int], ...]]:
    """Return each text's maximal byte spans covered by substrings that occur more than once in the corpus."""
    contents = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        content[start : start + min_length]
        for content in contents
        for start in range(len(content) - min_length + 1)
    )
    spans = []
    for content in contents:
        mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if substring_counts[content[start : start + min_length]] > 1:
                mask[start : start + min_length] = b"x" * min_length
        spans.append(tuple(match.span() for match in re.finditer(b"x+", mask)))
    return spans


def remove_spans(text: str | None, spans: tuple[tuple[int, int], ...]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def compute_contamination(
    text: str | None, benchmark_items: list[tuple], ngram_size: int = 13
) -> tuple:
    """Return the word count, matched word count, matched item IDs and whether the text is contaminated."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(raw_text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark_items
    ):
        size = min(ngram_size, len(item_tokens))
        ngrams = (
            {
                tuple(item_tokens[start : start + size])
                for start in range(len(item_tokens) - size + 1)
            }
            if item_tokens
            else set()
        )
        for start in range(len(tokens) - size + 1):
            if tuple(tokens[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )
