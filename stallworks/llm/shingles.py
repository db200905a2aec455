"""Build sets of 64-bit word shingle hashes and compute their signatures and overlaps."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stallworks.llm.words import (
    Words,
    combine_hashes,
    equal_runs,
    offsets,
    run_positions,
    run_sums,
)

# Document frequency thresholds: shingles up to the first are indexed individually, those up to the
# second in pairs, and the rest in triples.
RARE_DOC_FREQUENCY = 16
COMMON_DOC_FREQUENCY = 4096

_COLUMNS_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle
    containing all of them.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.index
    ]
    position = run_positions(words.per_text)
    words_remaining = np.repeat(words.per_text, words.per_text) - position
    shifted_hashes = (
        np.roll(hashes, -step) * (words_remaining > step) for step in range(width)
    )
    shingles = combine_hashes(*shifted_hashes)[
        (words_remaining >= width) | (position == 0)
    ]

    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    bounds = offsets(counts).tolist()
    for start, end in itertools.pairwise(bounds):
        shingles[start:end].sort()
    is_first = (shingles != np.roll(shingles, 1)) | (run_positions(counts) == 0)
    return shingles[is_first], run_sums(is_first, counts)


def min_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the minimum overlap a set of `size` shingles needs to reach `percent` similarity."""
    return -(-size * percent // 100)


def prefix_signatures(
    shared_shingles: np.ndarray, doc_frequency: np.ndarray, size: int, percent: int
) -> dict[int, int]:
    """Map a set's prefix signatures to the number of misses implied by a first match on each.

    The set has `size` shingles. `shared_shingles` are those that also occur in other texts, and
    `doc_frequency` holds their document frequencies. Two sets that meet the similarity threshold
    always share a signature. Based on Wang et al., "Local Similarity Search for Unstructured
    Text", 2016.

    Shingles are processed rarest first. Each is assigned to a group within its frequency class k
    and forms a signature with every combination of k - 1 earlier shingles in that group. A
    candidate that shares none of these signatures has at most k - 1 shingles from each group, so
    the rest count as misses. The prefix grows until the misses exceed what the threshold allows.

    Both sets must use the same groups, so the group count is derived from the smaller set's size,
    rounded down to a power of two. The count is low enough that two similar sets share k shingles
    in at least one group.
    """
    order = np.lexsort((shared_shingles, doc_frequency))
    classes = (
        1
        + (doc_frequency > RARE_DOC_FREQUENCY)
        + (doc_frequency > COMMON_DOC_FREQUENCY)
    )
    shingles = shared_shingles[order].tolist()
    classes = classes[order].tolist()
    min_candidate_size = min_overlap(size, percent)
    signatures: dict[int, int] = {}
    for bits in range(min_candidate_size.bit_length(), size.bit_length() + 1):
        size_bucket = 1 << (bits - 1)
        overlap = min_overlap(size_bucket, percent)
        num_groups = min(max(size_bucket - overlap, 1), (overlap - 1) // 3)
        groups = defaultdict(list)
        misses = size - len(shingles)
        for shingle, k in zip(shingles, classes if num_groups else itertools.repeat(1)):
            if misses > size - min_candidate_size:
                break
            group_shingles = groups[k, shingle % num_groups] if k > 1 else []
            for combination in itertools.combinations(group_shingles, k - 1):
                signature = (shingle + sum(combination)) % 2**63
                signatures[signature] = min(misses, signatures.get(signature, misses))
            misses += len(group_shingles) >= k - 1
            group_shingles.append(shingle)
    return signatures


def overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in `left` and `right`."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    common = np.intersect1d(*values)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for blocks in zip(
        *(
            _incidence(side, side_values, common)
            for side, side_values in zip((left, right), values)
        )
    ):
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int64)
    return overlaps


def _incidence(
    sets: pa.ListArray, values: np.ndarray, common: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of `sets` by `common` values, in batches of columns."""
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    columns = pc.index_in(values, pa.array(common)).fill_null(-1).to_numpy()
    order = np.argsort(columns)[np.count_nonzero(columns < 0) :]
    rows, columns = rows[order], columns[order]
    for start, end in equal_runs(columns // _COLUMNS_PER_BATCH):
        block_columns = columns[start:end] - columns[start]
        block = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        block[rows[start:end], block_columns] = 1
        yield block
