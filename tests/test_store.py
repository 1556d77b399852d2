"""Tests for store commits, snapshot isolation and segment compaction."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from studydock.schemas import DATA_TABLES, STORE_TABLES, Table
from studydock.sources.tables import Dataset
from studydock.store import versioned
from studydock.store.studies import attach_store, create_store, delete_studies
from studydock.store.summaries import count_store_rows
from studydock.store.versioned import Store, StoreError
from tests.build import multiset, make_df, rows

LEFT_TABLE = Table("left", {"id": "string", "value": "int"}, key=("id",))
RIGHT_TABLE = Table("right", LEFT_TABLE.columns, key=("id",))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    new_store = Store(spark, tmp_path / "store", [LEFT_TABLE, RIGHT_TABLE])
    new_store.create(
        {
            "left": make_df(
                spark, LEFT_TABLE.ddl, [("a", 1), ("a", 2), ("b", 3), (None, 4)]
            )
        }
    )
    return new_store


def test_upsert_replaces_all_rows_for_key_and_is_visible_only_after_commit(
    spark, store
):
    before = store.snapshot()
    staged = before.upsert(
        {"left": make_df(spark, LEFT_TABLE.ddl, [("a", 9), (None, 8), ("c", 7)])}
    )
    assert store.snapshot().read("left").count() == 4
    assert store.version() == 1
    staged.commit()
    assert rows(store.snapshot().read("left")) == multiset(
        ("a", 9), ("b", 3), ("c", 7), (None, 8)
    )
    assert rows(store.snapshot(1).read("left")) == multiset(
        ("a", 1), ("a", 2), ("b", 3), (None, 4)
    )


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    valid_df = make_df(spark, LEFT_TABLE.ddl, [("a", 9)])
    failing_df = valid_df.withColumn("value", F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        store.snapshot().upsert({"left": valid_df, "right": failing_df}).commit()
    assert store.version() == 1
    assert rows(store.snapshot().read("left"), "value") == multiset(
        (1,), (2,), (3,), (4,)
    )


def test_rejects_commit_from_stale_snapshot(spark, store):
    stale = store.snapshot()
    concurrent = store.snapshot()
    concurrent.upsert({"right": make_df(spark, LEFT_TABLE.ddl, [("x", 1)])}).commit()
    with pytest.raises(StoreError, match="Another writer"):
        stale.upsert({"right": make_df(spark, LEFT_TABLE.ddl, [("y", 2)])}).commit()
    assert rows(store.snapshot().read("right")) == multiset(("x", 1))


def test_store_is_readable_after_move(spark, store, tmp_path):
    store.snapshot().upsert(
        {"left": make_df(spark, LEFT_TABLE.ddl, [("a", 9)])}
    ).commit()
    moved = Store(
        spark,
        (tmp_path / "store").rename(tmp_path / "moved [1]"),
        [LEFT_TABLE, RIGHT_TABLE],
    )
    assert rows(moved.snapshot().read("left")) == multiset(
        ("a", 9), ("b", 3), (None, 4)
    )


def test_missing_store_or_version_raises(spark, store, tmp_path):
    with pytest.raises(StoreError, match="no store"):
        Store(spark, tmp_path / "absent", [LEFT_TABLE]).snapshot()
    with pytest.raises(StoreError, match="no version 5"):
        store.snapshot(5)


def test_random_writes_match_reference_model_within_segment_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 3)
    rng = random.Random(3)
    expected = [(str(n), n) for n in range(3000)]
    store = Store(spark, tmp_path / "store", [LEFT_TABLE])
    snapshot = store.create({"left": make_df(spark, LEFT_TABLE.ddl, expected)})
    base_segment = snapshot.segments["left"][0]
    for step in range(12):
        ids = [str(n) for n in rng.sample(range(12), 4)]
        keys_df = make_df(spark, "id string", [(key,) for key in ids])
        new_rows = [
            (key, -step)
            for key in ids
            for _ in range(rng.randrange(3))
            if step % 4 != 2
        ]
        if new_rows:
            snapshot = snapshot.upsert(
                {"left": make_df(spark, LEFT_TABLE.ddl, new_rows)}, keys_df
            ).commit()
        else:
            snapshot = snapshot.delete(["left"], keys_df).commit()
        expected = [row for row in expected if row[0] not in ids] + new_rows
        assert rows(store.snapshot().read("left")) == Counter(expected)
        assert len(snapshot.segments["left"]) <= 3
    assert store.version() == 13
    assert snapshot.segments["left"][0] == base_segment

    compacted = snapshot.compact().commit()
    assert len(compacted.segments["left"]) == 1
    assert rows(compacted.read("left")) == Counter(expected)


def test_read_unshared_includes_all_differences_between_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 3)
    base_rows = [(None, 0), ("1", 1), *((str(n), n) for n in range(3000))]
    initial = Store(spark, tmp_path, [LEFT_TABLE]).create(
        {"left": make_df(spark, LEFT_TABLE.ddl, base_rows)}
    )
    after_upsert = initial.upsert(
        {"left": make_df(spark, LEFT_TABLE.ddl, [("1", 1), ("2", None)])}
    ).commit()
    after_delete = after_upsert.delete(
        ["left"], make_df(spark, "id string", [("2",), (None,)])
    ).commit()
    merged = after_delete.upsert(
        {"left": make_df(spark, LEFT_TABLE.ddl, [("2", 2), ("3", 0)])}
    ).commit()
    assert len(merged.segments["left"]) == 2

    snapshots = [initial, after_upsert, after_delete, merged, merged.compact().commit()]
    all_rows = [rows(snapshot.read("left")) for snapshot in snapshots]
    pairs = list(product(range(len(snapshots)), repeat=2))
    unshared = {
        (a, b): rows(snapshots[a].read_unshared("left", snapshots[b])) for a, b in pairs
    }
    for a, b in pairs:
        assert unshared[a, b] <= all_rows[a]
        assert all_rows[a] - unshared[a, b] == all_rows[b] - unshared[b, a]
    assert unshared[0, 2] == multiset((None, 0), ("1", 1), ("1", 1), ("2", 2))
    assert unshared[2, 0] == multiset(("1", 1))


def test_create_store_is_idempotent_and_uses_declared_schemas(
    spark, small_data, tmp_path
):
    dataset = Dataset(spark, small_data)
    create_store(spark, tmp_path, dataset)
    snapshot = create_store(spark, tmp_path, dataset).snapshot()
    assert snapshot.version == 1
    for table in STORE_TABLES:
        assert dict(snapshot.read(table.name).dtypes) == table.columns
        assert rows(snapshot.read(table.name)) == rows(dataset.read(table.name))


def test_delete_studies_cascades_and_is_idempotent(spark, small_data, tmp_path):
    before = attach_store(Dataset(spark, small_data), tmp_path).snapshot()
    completed_df = before.read("studies").filter("overall_status = 'COMPLETED'")
    after = delete_studies(before, completed_df).commit()
    for table in DATA_TABLES:
        expected_df = before.read(table.name).join(completed_df, "nct_id", "left_anti")
        assert rows(after.read(table.name)) == rows(expected_df)
    assert rows(count_store_rows(delete_studies(after, completed_df).commit())) == rows(
        count_store_rows(after)
    )
