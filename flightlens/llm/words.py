"""Tokenize and shingle a batch of texts using flat arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flightlens.llm.workers import segment_offsets, segment_positions

SHINGLE_WORDS = 5

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Bags(NamedTuple):
    """One multiset per text: ``sizes`` distinct ``elements`` in ascending order, with their ``weights``."""

    sizes: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each element belongs to."""
        return segment_ids(self.sizes)

    def totals(self) -> np.ndarray:
        """Return the total weight of each multiset."""
        return np.bincount(self.owners(), self.weights, len(self.sizes)).astype(
            np.int64
        )


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that makes every output bit pseudorandom."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    sizes = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, sizes
    return words.filter(is_nonempty), np.bincount(
        segment_ids(sizes)[is_nonempty], minlength=len(sizes)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of every word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each token, zero-padding at the end of each text."""
    positions = np.arange(len(hashes)) + segment_ids(sizes) * (n - 1)
    length = len(hashes) + len(sizes) * (n - 1)
    padded = np.zeros(length + n, np.uint64)
    padded[positions] = hashes
    ngram_hashes = padded[:length].copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += padded[shift : length + shift]
    return mix64(ngram_hashes[positions])


def shingle_bags(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Bags:
    """Return the 63-bit hashes and counts of each text's shingles of ``shingle_words`` lowercased words.

    A shorter text yields a single shingle containing all its words. A text with no words yields none.
    """
    words, n_words = split_words(pc.utf8_lower(texts))
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    is_shingle_start = segment_positions(n_words) < np.repeat(n_shingles, n_words)
    shingles = (
        hash_ngrams(hash_words(words), n_words, shingle_words)[is_shingle_start] >> 1
    )
    offsets = segment_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        np.diff(np.searchsorted(run_starts, offsets)),
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )
