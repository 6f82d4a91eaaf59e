"""Documents in shelves: bounded runs of rows that share one list of distinct items.

A corpus count of every item in a text would need a shuffle of all its items.
A shelf lists its distinct items once and keeps, per document, only places in
that list, so that far fewer rows meet the corpus counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text or arrays that one shelf holds, about.
SHELF_BYTES = 8 << 20


def runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring rows that make up a shelf each, given the rows' bytes."""
    shelf = np.cumsum(sizes, dtype=np.int64) // SHELF_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(shelf)) + 1).tolist(), len(sizes)]
    return ((start, end) for start, end in zip(bounds, bounds[1:]) if start < end)


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers in a binary value, which are not copied."""
    return np.frombuffer(value.as_buffer(), kind)


def starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs begins that follow one another."""
    return np.cumsum(sizes) - sizes


def low_and_high(places: np.ndarray) -> dict[str, list[bytes]]:
    """Places as two columns; the high parts are mostly zero and compress to almost nothing."""
    return {"low": [(places & 0xFFFF).astype(np.uint16).tobytes()], "high": [(places >> 16).astype(np.uint16).tobytes()]}


def places_of(batch: pa.RecordBatch | pa.Table, row: int) -> np.ndarray:
    """What :func:`low_and_high` stored."""
    return numbers(batch["low"][row], np.uint16) + (numbers(batch["high"][row], np.uint16).astype(np.int64) << 16)


def by_frequency(found: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of items from common to rare, and each item's place in it; common items get small places."""
    order = np.argsort(-np.bincount(found, minlength=kinds), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return order, rank
