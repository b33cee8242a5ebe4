"""Exact arithmetic on NumPy integer arrays, for helpers that run on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def extend_xxhash64(seed: int, *columns: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64(..., *columns)`` for 64-bit columns.

    ``seed`` is the hash of the preceding arguments, ``xxhash64(...)``.
    """
    p1, p2, p3, p4, p5 = map(np.uint64, _XXH64_PRIMES)
    state = np.full(len(columns[0]), seed, np.int64).view(np.uint64)
    for column in columns:
        lane = column.view(np.uint64) * p2
        state += p5 + np.uint64(8)
        state ^= (lane << 31 | lane >> 33) * p1
        state = (state << 27 | state >> 37) * p1 + p4
        for shift, prime in ((33, p2), (29, p3)):
            state ^= state >> shift
            state *= prime
        state ^= state >> 32
    return state.view(np.int64)


def exact_excess_weight(
    volume: np.ndarray | int, weight: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute ``volume * weight - a * b``, falling back to Python ints if int64 could overflow."""
    max_abs = [
        int(np.abs(operand).max(initial=0)) for operand in (volume, weight, a, b)
    ]
    if max_abs[0] * max_abs[1] + max_abs[2] * max_abs[3] >= 2**63:
        weight, a = weight.astype(object), a.astype(object)
    return volume * weight - a * b


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum values by group id. Avoids ``bincount``, which loses precision on large values."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, downcasting so small ones use the faster radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
