"""Versioned tables that survive a stop at any moment, snapshots kept as intervals, and bucketed catalog tables."""

import io
import os

import numpy as np
import pytest

from lojista.plans import orders, purchases
from lojista.sinks.versioned import VersionedTable, append_snapshot, snapshot_at, upsert

SCHEMA = "k long, v string"


def rows_of(table):
    return {tuple(r) for r in table.read().collect()}


def test_a_small_batch_writes_one_bucket(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/buckets")
    upsert(table, spark.createDataFrame([(i, "old") for i in range(500)], SCHEMA), ["k"])
    version = upsert(table, spark.createDataFrame([(7, "new")], "k int, v string"), ["k"])
    assert len([d for d in os.listdir(table.version_path(version)) if "=" in d]) == 1
    assert rows_of(table) == {(i, "new" if i == 7 else "old") for i in range(500)}
    upsert(table, spark.createDataFrame([], SCHEMA), ["k"], batch="b")
    assert table.last_batch() == "b" and table.read().count() == 500


def test_a_batch_writes_only_its_own_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("lojista.sinks.versioned._MOST_LATER", 3)
    table, held = VersionedTable(spark, f"{scratch}/own-rows"), {i: "0" for i in range(40)}
    table.replace_rows(spark.createDataFrame(list(held.items()), SCHEMA), ["k"], buckets=2)
    sizes = []
    for turn in range(1, 6):
        batch = {7: str(turn), 100 + turn: "new"}
        version = table.replace_rows(spark.createDataFrame(list(batch.items()), SCHEMA), ["k"])
        sizes.append(spark.read.parquet(table.version_path(version)).count())
        held |= batch
        assert rows_of(table) == set(held.items())
    assert sizes[:3] == [2, 2, 2] and sizes.count(2) < 5  # a bucket with three later versions is written whole


@pytest.mark.parametrize("first", ["commit", "upsert"])
def test_a_stop_before_the_log_leaves_the_old_version(spark, scratch, monkeypatch, first):
    table = VersionedTable(spark, f"{scratch}/stop-{first}")
    old, new = (spark.createDataFrame([(1, v), (2, v)], SCHEMA) for v in ("old", "new"))
    table.commit(old) if first == "commit" else upsert(table, old, ["k"])

    def stop(*args):
        raise InterruptedError

    for write in (lambda: table.commit(new), lambda: upsert(table, new, ["k"])):
        with monkeypatch.context() as patch:
            patch.setattr(table, "_publish", stop)
            with pytest.raises(InterruptedError):
                write()
        assert rows_of(table) == {(1, "old"), (2, "old")} and table.version() == 1
    os.makedirs(f"{table.path}/_log/_temporary/0", exist_ok=True)  # what an unfinished write of the log leaves
    assert rows_of(table) == {(1, "old"), (2, "old")}
    assert upsert(table, new, ["k"]) == 2 and rows_of(table) == {(1, "new"), (2, "new")}


def test_any_snapshot_can_be_rebuilt(spark, scratch):
    rng, table, taken = np.random.default_rng(3), VersionedTable(spark, f"{scratch}/history"), {}
    for moment in ("2025-01-01T08:00:00", "2025-01-01T20:00:00", "2025-01-02T08:00:00"):
        taken[moment] = {(int(k), None if rng.random() < 0.3 else str(rng.integers(0, 3))) for k in rng.choice(12, 8, replace=False)}
        for _ in range(2):  # a repeated run changes nothing
            append_snapshot(table, spark.createDataFrame(sorted(taken[moment], key=str), SCHEMA), ["k"], moment)
    assert table.version() == 3
    for moment, rows in taken.items():
        assert {tuple(r) for r in snapshot_at(table, moment).collect()} == rows
    assert snapshot_at(table, "2024-12-31T00:00:00").isEmpty()


def test_ties_between_snapshots(spark):
    # Each row beats the one before it by the next rule.
    plain = dict(purchase_id="p", generated_at=1, updated_at=1, status="paid", metadata_json=None, installments=[(None,)], fee_cents=None, tags=["z"])
    better = [plain, plain | {"metadata_json": "a"}, plain | {"metadata_json": "A", "installments": [(1,)]},
              plain | {"metadata_json": "0", "installments": [(1,)], "fee_cents": 1}, plain | {"metadata_json": "0", "installments": [(1,)], "fee_cents": 0, "tags": ["zz"]}]
    schema = ("purchase_id string, generated_at int, updated_at int, status string, metadata_json string, "
              "installments array<struct<due:int>>, fee_cents long, tags array<string>")
    names = [part.split()[0] for part in schema.split(", ")]
    for last in range(1, len(better)):
        (found,) = purchases.newest_snapshots(spark.createDataFrame([tuple(row[n] for n in names) for row in better[:last + 1]], schema)).collect()
        assert found.asDict(recursive=True)["tags"] == better[last]["tags"] and found.metadata_json == better[last]["metadata_json"] and found.fee_cents == better[last]["fee_cents"]
