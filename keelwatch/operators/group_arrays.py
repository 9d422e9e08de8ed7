"""Vectorized per-group statistics, computed by each Spark task on its own partition.

The module is pickled by value for the executors, so it imports nothing else from the library.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def _factorize_keys(
    rows: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group ID and each group's first row index. Null keys compare equal."""
    group_ids = np.zeros(len(rows), np.int64)
    first_indices = np.zeros(1, np.int64)
    for key in keys:
        encoded = rows[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        _, first_indices, group_ids = np.unique(
            codes, return_index=True, return_inverse=True
        )
    return group_ids, first_indices


def _get_non_null_values(
    cells: pa.ChunkedArray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's non-null values and their group IDs."""
    return (
        cells.drop_null().to_numpy().astype(float),
        group_ids[cells.is_valid().to_numpy()],
    )


def _group_sums(values: np.ndarray, group_ids: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(group_ids, values, size).astype(float)


def _group_moments(
    values: np.ndarray, group_ids: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each group's count, mean, and sum of squared deviations from the mean."""
    n = np.bincount(group_ids, minlength=size)
    mean = _group_sums(values, group_ids, size) / np.maximum(n, 1)
    # Correct the accumulated rounding error so that identical readings have zero deviation.
    mean += _group_sums(values - mean[group_ids], group_ids, size) / np.maximum(n, 1)
    return n, mean, _group_sums((values - mean[group_ids]) ** 2, group_ids, size)


def _sort_within_groups(
    values: np.ndarray, group_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    order = order[
        np.argsort(group_ids[order].astype(np.min_scalar_type(size)), kind="stable")
    ]
    return values[order], group_ids[order]


def _group_value_counts(
    values: np.ndarray, group_ids: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return distinct values, counts and group offsets for input sorted by group and value."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (group_ids[1:] != group_ids[:-1])
    run_starts = np.flatnonzero(is_first)
    offsets = np.searchsorted(group_ids[run_starts], np.arange(size + 1)).astype(
        np.int32
    )
    return values[run_starts], np.diff(run_starts, append=len(values)), offsets


def _order_independent_sums(
    values: np.ndarray, group_ids: np.ndarray, size: int
) -> np.ndarray:
    """Sum each group from its value counts, as for large groups, so row order has no effect."""
    distinct_values, counts, offsets = _group_value_counts(
        *_sort_within_groups(values, group_ids, size), size
    )
    weights = counts.astype(float)
    return np.array(
        [
            weights[start:end] @ distinct_values[start:end]
            for start, end in pairwise(offsets.tolist())
        ]
    )


def clip(
    keys: Sequence[str],
    columns: Sequence[str],
    deviations: float,
    slack: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sigma-clip complete groups together, iterating on each until a round removes no outliers."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    row_group_ids, first_indices = _factorize_keys(rows, keys)
    key_columns = {key: rows[key].take(first_indices) for key in keys}
    n_groups = len(first_indices)
    for column in columns:
        all_values, all_group_ids = _get_non_null_values(rows[column], row_group_ids)
        active_indices = np.arange(len(all_values))
        is_inlier = np.ones(len(all_values), bool)
        rounds = np.zeros(n_groups, np.int32)
        stddev = np.zeros(n_groups)
        while len(active_indices):
            values = all_values[active_indices]
            group_ids = all_group_ids[active_indices]
            n, current_mean, sum_sq_dev = _group_moments(values, group_ids, n_groups)
            np.copyto(
                stddev,
                np.sqrt(sum_sq_dev / np.where(n > 1, n - 1, np.nan)),
                where=n > 0,
            )
            is_outlier = (
                np.abs(values - current_mean[group_ids])
                > deviations * stddev[group_ids] + slack
            )
            has_outliers = np.bincount(group_ids[is_outlier], minlength=n_groups) > 0
            rounds += has_outliers
            is_inlier[active_indices[is_outlier]] = False
            active_indices = active_indices[has_outliers[group_ids] & ~is_outlier]
        values = all_values[is_inlier]
        group_ids = all_group_ids[is_inlier]
        n_total = np.bincount(all_group_ids, minlength=n_groups)
        n_inliers = np.bincount(group_ids, minlength=n_groups)
        mean = _order_independent_sums(values, group_ids, n_groups) / np.maximum(
            n_inliers, 1
        )
        stats = {
            "parameter": pa.repeat(column, n_groups),
            "n_kept": n_inliers,
            "n_removed": n_total - n_inliers,
            "mean": pa.array(mean, mask=np.isnan(mean)),
            "stddev": pa.array(stddev, mask=np.isnan(stddev)),
            "rounds": rounds,
        }
        yield from pa.table(key_columns | stats).filter(n_total > 0).to_batches()


def summarise(
    keys: Sequence[str],
    grains: Sequence[Sequence[str]],
    columns: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the sums and the low and high medians for each group at each grain.

    Partial groups (``is_part``) also include their mean and value counts.
    """
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    for grain_index, grain in enumerate(grains):
        row_group_ids, first_indices = _factorize_keys(rows, grain)
        n_groups, is_partial = (
            len(first_indices),
            rows["is_part"].to_numpy()[first_indices],
        )
        key_columns = {key: pa.nulls(n_groups, rows[key].type) for key in keys}
        key_columns |= {key: rows[key].take(first_indices) for key in grain}
        key_columns |= {
            "grain": np.full(n_groups, grain_index, np.int32),
            "is_part": is_partial,
        }
        for column in columns:
            values, group_ids = _get_non_null_values(rows[column], row_group_ids)
            (n, mean, sum_sq_dev), total = _group_moments(
                values, group_ids, n_groups
            ), _group_sums(values, group_ids, n_groups)
            values, group_ids = _sort_within_groups(values, group_ids, n_groups)
            partial_mask = is_partial[group_ids]
            distinct_values, counts, offsets = _group_value_counts(
                values[partial_mask], group_ids[partial_mask], n_groups
            )
            # Pad with NaN so that the median indices of empty groups stay in bounds.
            group_starts = np.cumsum(n) - n
            padded_values = np.append(values, np.nan)
            stats = {
                "parameter": pa.repeat(column, n_groups),
                "n": n,
                "total": pa.array(total, mask=n == 0),
                "squares": sum_sq_dev,
                "low": pa.array(
                    padded_values[group_starts + (n - 1) // 2], mask=n == 0
                ),
                "high": pa.array(padded_values[group_starts + n // 2], mask=n == 0),
                "mean": pa.array(mean, mask=~is_partial),
                "readings": pa.ListArray.from_arrays(offsets, distinct_values),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
            yield from pa.table(key_columns | stats).to_batches()
