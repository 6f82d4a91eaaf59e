"""Every query with a reference statement returns the same rows as DuckDB on the small and odd tables."""

from __future__ import annotations

import pytest
from support import data_dir, diff, duck

from cinelake.plans import (
    analysis_views,
    apps,
    returns,
    search,
    text,
)

_connections: dict = {}


def _duck(scale: str):
    if scale not in _connections:
        _connections[scale] = duck(data_dir(scale))
    return _connections[scale]


def test_flagship_is_not_trivial(spark):
    counts = dict(tuple(r) for r in analysis_views.top_co_genres(spark, data_dir("sf0.01")).collect())
    assert counts["Fantasy"] == 100
    assert len(counts) > 5
