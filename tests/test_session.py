"""Tests for concurrent job execution."""

from __future__ import annotations

from functools import partial
from threading import Barrier

from haulyard.session import run_concurrently


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=30)

    def set_and_get_property(value):
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, [partial(set_and_get_property, value) for value in "ab"]
    ) == ["a", "b"]
