"""Blocks of binned training examples, and the per-task histograms used to grow trees.

The bin indices of six features are packed as the digits of one integer word. With up to 40 bins a
word fits in four bytes, which is what MLlib uses for a single value.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from wearline.models.matrices import Chunk, Matrices

# Number of bins requested from MLlib. It returns more if its row sample is larger than expected.
BINS = 32

_BINS_PER_WORD = 6

# Large enough to amortise NumPy call overhead, and small enough that the few columns processed
# together fit in the CPU cache. With 155 features a block takes just under 8 MB.
_BLOCK_ROWS = 70_000

# Packed bins with shape (word, example), the labels, the weight shared by all examples, and the
# base used to pack the bins.
Block = tuple[np.ndarray, np.ndarray, float, int]

# Maps node ID to (feature, last bin of the left child). Node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]


def build_binned_blocks(
    dataset: DataFrame | Matrices, thresholds: Sequence[np.ndarray]
) -> RDD[Block]:
    """Pack rows of `features`, `label` and `weight` into blocks, binned by `thresholds`."""
    num_words = -(-len(thresholds) // _BINS_PER_WORD)
    base = max(map(len, thresholds)) + 1
    dtype = np.uint32 if base**_BINS_PER_WORD < 2**32 else np.int64

    def encode_block(
        weight: float, words: np.ndarray, labels: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "words": [words.tobytes()],
            "labels": [labels.tobytes()],
            "weight": [weight],
        }
        return pa.record_batch(columns)

    def concat_buffer(buffer: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        return [np.concatenate(arrays, axis=-1) for arrays in zip(*buffer)]

    def pack_blocks(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        buffers_by_weight: dict[float, list] = {}
        for values, labels, weights in chunks:
            words = np.zeros((num_words, len(labels)), dtype)
            for feature, bin_edges in enumerate(thresholds):
                word, pos = divmod(feature, _BINS_PER_WORD)
                above = (values[feature] > bin_edges[:, None]).view(np.uint8)
                words[word] += above.sum(
                    axis=0, dtype=np.min_scalar_type(base)
                ) * dtype(base**pos)
            for weight in np.unique(weights).tolist():
                buffer = buffers_by_weight.setdefault(weight, [])
                buffer.append((words[:, weights == weight], labels[weights == weight]))
                while (
                    sum(len(chunk_labels) for _, chunk_labels in buffer) > _BLOCK_ROWS
                ):
                    arrays = concat_buffer(buffer)
                    buffer[:] = [tuple(array[..., _BLOCK_ROWS:] for array in arrays)]
                    yield encode_block(
                        weight, *(array[..., :_BLOCK_ROWS] for array in arrays)
                    )
        for weight, buffer in buffers_by_weight.items():
            yield encode_block(weight, *concat_buffer(buffer))

    def decode_block(row: Row) -> Block:
        words = np.frombuffer(row.words, dtype).reshape(num_words, -1)
        return words, np.frombuffer(row.labels), row.weight, base

    packed_df = Matrices.of(dataset).map(
        pack_blocks, "words binary, labels binary, weight double"
    )
    return packed_df.rdd.map(decode_block)


def _fast_divmod(word: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `divmod` using floor division, which NumPy vectorises better."""
    quotient = word // divisor
    return quotient, word - quotient * divisor


def unpack_bins(block: Block) -> np.ndarray:
    """Unpack a block's bin indices into an array of shape (example, feature)."""
    words, _, _, base = block
    digits = []
    for word in words:
        for _ in range(_BINS_PER_WORD):
            word, digit = _fast_divmod(word, base)
            digits.append(digit.astype(np.min_scalar_type(base)))
    return np.array(digits).T.copy()


def assign_leaves(block: Block, splits: Splits) -> np.ndarray:
    """Return the leaf node ID of each example in a block."""
    words, _, _, base = block
    dtype = np.min_scalar_type(2 * max(splits, default=0) + 1).type
    leaf_ids = np.ones(words.shape[1], dtype)
    for node, (feature, split_bin) in sorted(splits.items()):
        word, pos = divmod(feature, _BINS_PER_WORD)
        goes_right = (
            _fast_divmod(words[word], base ** (pos + 1))[1]
            >= (split_bin + 1) * base**pos
        )
        leaf_ids += (leaf_ids == node).view(np.uint8) * (
            dtype(node) + goes_right.view(np.uint8)
        )
    return leaf_ids


def filter_block_by_nodes(
    block: Block, splits: Splits, node_ids: Sequence[int]
) -> tuple[Block, np.ndarray]:
    """Return a block of the examples in `node_ids`, grouped by node, and their original indices."""
    words, labels, weight, base = block
    leaf_ids = assign_leaves(block, splits)
    rows = np.concatenate([np.flatnonzero(leaf_ids == node) for node in node_ids])
    return (words.take(rows, axis=1, mode="wrap"), labels[rows], weight, base), rows


def compute_node_stats(
    block: Block,
    targets: np.ndarray,
    splits: Splits,
    node_ids: Sequence[int],
    counting: bool,
    needed: Mapping[int, Collection[int]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute feature histograms and the weighted sum of squared targets for each of `node_ids`.

    Each histogram bin holds the example count, total weight and weighted sum of `targets`.
    If `counting` is false, the first two are left at 0, which is faster. Blocks returned by
    `filter_block_by_nodes` are also faster to process. If `needed` lists the features required per
    node, the histograms of other features may be all zeros.
    """
    words, _, weight, base = block
    leaf_ids = assign_leaves(block, splits)
    stats = []
    sum_squares = []
    for node in node_ids:
        rows = np.flatnonzero(leaf_ids == node)
        if len(rows) and rows[-1] - rows[0] < len(rows):
            rows = slice(rows[0], rows[-1] + 1)
        node_targets = targets[rows]
        histograms = _build_histograms(
            words[:, rows], base, node_targets, counting, needed and needed[node]
        )
        stats.append(
            [histograms.imag, weight * histograms.imag, weight * histograms.real]
        )
        sum_squares.append(weight * np.square(node_targets).sum())
    return np.array(stats), np.array(sum_squares)


def _build_histograms(
    words: np.ndarray,
    base: int,
    targets: np.ndarray,
    counting: bool,
    features: Collection[int] | None,
) -> np.ndarray:
    """Sum the targets by feature and bin, with counts in the imaginary part if `counting`.

    Scatter-add is the bottleneck, so each call accumulates counts and sums for two features.
    """
    values = targets + 1j if counting else targets
    histograms = np.zeros((len(words) * _BINS_PER_WORD, base), values.dtype)
    pairs = {feature // 2 for feature in features or range(len(histograms))}
    ones = np.ones(base, values.dtype)
    for i, word in enumerate(words if len(targets) else []):
        high_digits, first = _fast_divmod(word, base**2)
        third, second = _fast_divmod(high_digits, base**2)
        for pair, joint_bins in enumerate(
            (first, second, third), start=i * _BINS_PER_WORD // 2
        ):
            if pair in pairs:
                hist2d = _scatter_add(joint_bins, values, base**2).reshape(base, base)
                histograms[2 * pair], histograms[2 * pair + 1] = ones.dot(
                    hist2d
                ), hist2d.dot(ones)
    return histograms


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` by index, like `np.bincount` but with support for complex weights."""
    if values.dtype.kind != "c":
        return np.bincount(indices, values, size)
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, indices.astype(np.intp), values)
    return sums
