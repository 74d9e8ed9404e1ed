"""Word shingling, MinHash sketches and exact Jaccard comparison; see :mod:`.near_dedup`."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cotally.llm.batches import dictionary_encode_words

SKETCH_TOKENS = 128

# Number of shingles hashed at a time, small enough for the hashes to stay in the CPU cache.
_SHINGLES_PER_STEP = 512


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd 64-bit multipliers, each of which defines a permutation of the hash space."""
    return np.random.default_rng(seed).integers(
        0, 2**64, count, np.uint64
    ) | np.uint64(1)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words has a single shingle, or none if it has no words.
    """
    vocabulary, word_ids, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    ).take(word_ids)

    multipliers = generate_odd_multipliers(width, 0)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    shingles = sum(
        padded[i : i + len(hashes)] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    shingles ^= shingles >> np.uint64(32)
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        elif stop > start:
            yield (hashes[start:stop] * multipliers[: stop - start]).sum(keepdims=True)
        else:
            yield hashes[:0]


def compute_minhashes(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation.

    Two sets share a given MinHash value with probability equal to their Jaccard similarity.
    """
    minhashes = np.full(len(permutations), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        permuted = shingles[start : start + _SHINGLES_PER_STEP, None] * permutations
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def find_spanning_edges(
    labels: Sequence[int], sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the label pairs of a spanning forest connecting sets whose Jaccard similarity meets the threshold.

    Sets with the same label are treated as connected. Each set is compared exactly with later sets outside its
    component, so a cluster of near-duplicates takes one comparison per member.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    labels = np.array(labels)
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(distinct), bool)
    for i, (current_set, size) in enumerate(zip(encoded_sets[:-1], sizes)):
        size_mask = meets_threshold(
            np.minimum(sizes, size), np.maximum(sizes, size), threshold
        )
        candidates = i + np.flatnonzero((size_mask & (labels != labels[i]))[i:])
        if not len(candidates):
            continue
        in_current_set[current_set] = True
        is_shared = in_current_set[
            np.concatenate([encoded_sets[j] for j in candidates.tolist()])
        ]
        in_current_set[current_set] = False
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for label in set(
            labels[
                candidates[
                    meets_threshold(
                        overlap, size + sizes[candidates] - overlap, threshold
                    )
                ]
            ].tolist()
        ):
            yield labels[i].item(), label
            labels[labels == label] = labels[i]


def meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``numerator / denominator >= threshold`` using exact integer arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
