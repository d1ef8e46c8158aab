"""Brute-force reference implementations of the operators, written for clarity over speed."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def connected_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    labels = np.array(ids)
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def simhash_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    simhashes = []
    for text in texts.values():
        words = split_words(ascii_lower(text))
        shingles = (
            [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
            if words
            else []
        )
        hashes = np.array(
            [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
        )
        simhashes.append(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
            )
        )
    adjacency = np.array(
        [[(left ^ right).bit_count() <= 3 for right in simhashes] for left in simhashes]
    )
    return list(
        zip(texts, simhashes, connected_components(list(texts), adjacency), strict=True)
    )


def repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicate substrings of at least `length` bytes and return each text's removed spans and remainder."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, mask, strict=True)
                    if not is_duplicate
                ),
            )
        )
    return results


def repeated_words(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's word spans covered by an n-gram of `length` words that occurs more than once."""
    tokenized = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        hash(words[i : i + length])
        for words in tokenized
        for i in range(len(words) - length + 1)
    )
    results = []
    for words in tokenized:
        mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if counts[hash(words[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        results.append([match.span() for match in re.finditer(b"\1+", mask)])
    return results


def without_repeats(texts: list[str], min_bytes: int, min_words: int) -> list[str]:
    """Return each text with both byte-level and word-level duplicate passages removed."""
    results = []
    for text, (spans, _), runs in zip(
        texts, repeats(texts, min_bytes), repeated_words(texts, min_words), strict=True
    ):
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", text.encode()))
        removed_spans = [
            *spans,
            *((words[start].start(), words[end - 1].end()) for start, end in runs),
        ]
        removed = {i for start, end in removed_spans for i in range(start, end)}
        results.append(
            bytes(
                byte for i, byte in enumerate(text.encode()) if i not in removed
            ).decode(errors="ignore")
        )
    return results


def base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def key_phrases(text: str | None) -> list[tuple[int, str]]:
    words = license_words(text)
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    candidates = ((i, phrase) for i in range(len(words)) for phrase in labels)
    return [
        (i, labels[phrase])
        for i, phrase in candidates
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


def cosine_adjacency(vectors: np.ndarray, threshold: float = 0.95) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= threshold) & ~np.eye(len(vectors), dtype=bool)
