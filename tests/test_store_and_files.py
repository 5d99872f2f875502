"""Table store commits, CSV round trips and the landing reject path."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from dimsmith.sources.store import TableStore


def _folder(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-")


def test_commit_publishes_all_tables_or_none(spark):
    store = TableStore(spark, _folder("store"))
    a = store.write("a", spark.range(3))
    b = store.write("b", spark.range(5))
    assert store.tables() == []
    store.commit({"a": a, "b": b}, run_id="r1", stage="s1", high_water={"a": 2})
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    # A written but uncommitted version stays invisible.
    store.write("a", spark.range(100))
    assert store.read("a").count() == 3
    assert store.finished("r1") == {"s1": 0}
    assert store.head().high_water == {"a": 2}
    store.commit({"b": None})
    assert store.tables() == ["a"]
    with pytest.raises(KeyError):
        store.read("b")
