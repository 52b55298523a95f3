"""Repeated builds and repairs of a stored fact."""

from __future__ import annotations

import glob
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from farebox.plans import jobs
from farebox.plans.models import trips_deduplicated
from tests.fixtures import edge_sources


def counts(build) -> dict[str, int]:
    return {r["relation"]: r["row_count"] for r in build.row_counts().collect()}


def test_a_build_moves_only_trips_that_share_a_key(spark):
    src = edge_sources(spark)
    rows = jobs.unioned(src).persist()
    whole, in_place = (trips_deduplicated(rows, src.payment_lookup, in_place=x) for x in (False, True))
    assert sorted(map(str, in_place.collect())) == sorted(map(str, whole.collect()))
    assert "LeftAnti" in in_place._jdf.queryExecution().executedPlan().toString()
    rows.unpersist()
