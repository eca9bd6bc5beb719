"""Word shingle sets and the two sketches used to approximate them in similarity search.

A MinHash *signature* holds the set's minimum hash under many permutations; two signatures match
in an entry with probability equal to the sets' Jaccard similarity. A *bitmap* holds the parity of
the number of shingles hashed to each bit. Shared shingles cancel under XOR, so the Hamming distance
never exceeds the size of the symmetric difference: bitmap filtering has no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagtide.llm import batches

SIGNATURE_LENGTH = 128
_BITS_PER_SHINGLE = 4
_MIN_BITMAP_BITS = 1024
_SHINGLES_PER_CHUNK = 1024
# Multiplying by an odd number is a bijection on 32-bit integers, so each defines a permutation.
_PERMUTATION_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"order", seed) | 1 for seed in range(SIGNATURE_LENGTH)],
    np.uint32,
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    shingle_hashes = _hash_windows(word_hashes, min(width, len(word_hashes)))
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield _hash_windows(word_hashes[start:stop], stop - start)


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash of a shingle set under each permutation."""
    hashes = (shingles >> 32).astype(np.uint32)
    signature = np.full(SIGNATURE_LENGTH, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        permuted = (
            _PERMUTATION_MULTIPLIERS[:, None]
            * hashes[start : start + _SHINGLES_PER_CHUNK]
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature.view(np.int32)


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a set's parity bitmap. Its length is a power of two that scales with the set size."""
    n_bits = max(
        _MIN_BITMAP_BITS, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length()
    )
    counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def fold_bitmap(bitmap_bytes: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a bitmap into the same set's bitmap of size `n_bytes`, as 64-bit words."""
    words = np.frombuffer(bitmap_bytes, np.uint64)
    return (
        words
        if words.nbytes == n_bytes
        else np.bitwise_xor.reduce(words.reshape(-1, n_bytes // 8))
    )


def meets_threshold(
    n_total: np.ndarray, n_differing: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity of each pair of sets is at least `threshold`.

    `n_total` is the sum of the two set sizes; `n_differing` is the symmetric difference size.
    """
    return threshold.denominator * (n_total - n_differing) >= threshold.numerator * (
        n_total + n_differing
    )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into a single hash."""
    combined = hashes[: len(hashes) - width + 1].copy()
    for offset in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> 29
        combined += hashes[offset : offset + len(combined)]
    return combined
