"""Test atomic commits and enforcement of table schemas and constraints."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from lowtide.operators.constraints import ConstraintError, validate_keys
from lowtide.sinks import store as store_module
from lowtide.tables import STOCK_DATA, STOCK_INCOME_DATA, STOCKS_MASTER, Table
from lowtide.workspace import create_literal_df, materialize

NOTES = Table("notes", key=("id",))


def test_append_matches_columns_by_name_and_fills_defaults(spark, store):
    with store.change() as txn:
        txn.append(
            STOCKS_MASTER,
            create_literal_df(spark, unknown="x", ticker="AAA", stock_id=7),
        )
    assert store.read(STOCKS_MASTER).collect() == [(7, "AAA", None, None, None, False)]


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"stock_id": 1, "id": 1, "period_type": "annual"}, "period_end"),
        ({"unknown": 1}, "None of the columns"),
    ],
)
def test_write_missing_required_columns_is_rejected(spark, store, values, complaint):
    with pytest.raises(ConstraintError, match=complaint), store.change() as txn:
        txn.append(STOCK_INCOME_DATA, create_literal_df(spark, **values))


def test_not_null_violation_fails_write(spark, store):
    with pytest.raises(
        PySparkException, match="ticker must not be null"
    ), store.change() as txn:
        txn.replace(
            STOCKS_MASTER,
            spark.range(1).selectExpr("id AS stock_id", "string(NULL) AS ticker"),
        )
    assert not store.snapshot().has(STOCKS_MASTER)


def test_appends_accumulate_and_empty_append_is_noop(spark, store):
    with store.change() as txn:
        txn.append(NOTES, create_literal_df(spark, id=1))
        txn.append(NOTES, create_literal_df(spark, id=2))
    original_dirs = store.snapshot().folders(NOTES)
    with store.change() as txn:
        assert txn.append(NOTES, create_literal_df(spark, id=3).limit(0)).count == 0
    assert store.snapshot().folders(NOTES) == original_dirs
    assert sorted(store.read(NOTES).collect()) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("stock_id", "ticker", "complaint"),
    [
        (1, "BBB", "already stored stock_id"),
        (2, "AAA", "already stored ticker"),
        (2, "é" * 17, "longer than 16"),
    ],
)
def test_constraint_violation_on_append_aborts_transaction(
    spark, store, stock_id, ticker, complaint
):
    with pytest.raises(ConstraintError, match=complaint), store.change() as txn:
        txn.append(
            STOCKS_MASTER,
            create_literal_df(spark, stock_id=1, ticker="AAA", ticker_name="é" * 255),
        )
        txn.append(
            STOCKS_MASTER, create_literal_df(spark, stock_id=stock_id, ticker=ticker)
        )
    assert store.snapshot().manifest.version == 0


def test_failed_transaction_commits_no_tables(spark, store):
    with store.change() as txn:
        txn.replace(NOTES, create_literal_df(spark, id=1))
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.replace(NOTES, create_literal_df(spark, id=2))
        txn.create(STOCK_DATA)
        assert (txn.read(NOTES).collect(), store.read(NOTES).collect()) == (
            [(2,)],
            [(1,)],
        )
        raise KeyboardInterrupt
    assert store.read(NOTES).collect() == [(1,)]
    assert not store.snapshot().has(STOCK_DATA)
    assert [spark.read.parquet(path).collect() for path in store.unused_folders()] == [
        [(2,)]
    ]


def test_readers_have_snapshot_isolation(spark, store):
    with store.change() as txn:
        txn.replace(NOTES, create_literal_df(spark, id=1))
    snapshot_df = store.read(NOTES)
    with store.change() as txn:
        txn.replace(NOTES, snapshot_df.selectExpr("id + 1 AS id"))
    assert (snapshot_df.collect(), store.read(NOTES).collect()) == ([(1,)], [(2,)])


def test_commit_based_on_stale_version_is_rejected(store):
    with pytest.raises(
        FileExistsError
    ), store.change(), store.change() as concurrent_txn:
        concurrent_txn.create(STOCK_DATA)
    assert store.snapshot().has(STOCK_DATA)


def test_snapshot_resolves_latest_version_after_each_commit(store):
    for version in range(20):
        assert store.snapshot().manifest.version == version
        with store.change():
            pass


@pytest.mark.parametrize(("newest_by", "winner"), [(None, "third"), ("age", "second")])
def test_upserts_keep_one_row_per_key_after_compaction(
    spark, store, monkeypatch, newest_by, winner
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    table = Table("notes", key=("id",), newest_by=newest_by)
    for key, age, note in [
        (1, 5, "first"),
        (2, 0, "other"),
        (1, 9, "second"),
        (1, 7, "third"),
    ]:
        with store.change() as txn:
            txn.upsert(table, create_literal_df(spark, id=key, age=age, note=note))
    snapshot = store.snapshot()
    assert dict(
        snapshot.read(snapshot.table("notes")).select("id", "note").collect()
    ) == {1: winner, 2: "other"}
    assert len(snapshot.folders(table)) == 2


def test_small_upserts_do_not_rewrite_large_base_files(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    with store.change() as txn:
        txn.replace(NOTES, spark.range(100).selectExpr("id", "0L AS edition"))
        (base_dir,) = txn.folders(NOTES)
        for revision in range(1, 7):
            txn.upsert(
                NOTES, create_literal_df(spark, id=revision % 2, edition=revision)
            )
        txn.append(NOTES, create_literal_df(spark, id=100, edition=7))
    assert store.snapshot().folders(NOTES)[0] == base_dir
    assert len(store.snapshot().folders(NOTES)) <= 3
    assert sorted(store.read(NOTES).collect()) == [
        (0, 6),
        (1, 5),
        *((n, 0) for n in range(2, 100)),
        (100, 7),
    ]


def test_validate_keys_reports_duplicate_and_foreign_key_violations(spark):
    valid_rows = [
        (1, date(2026, month, day)) for month in (1, 3) for day in range(1, 32)
    ]
    master_df = create_literal_df(spark, stock_id=1)

    def validate_rows(rows):
        validate_keys(
            spark.createDataFrame(rows, "stock_id long, price_date date"),
            STOCK_DATA,
            master_df,
        )

    validate_rows(valid_rows)
    with pytest.raises(
        ConstraintError, match="repeated stock_id, price_date in 1 case.*2026-03"
    ):
        validate_rows([*valid_rows, valid_rows[-1]])
    with pytest.raises(
        ConstraintError, match='not in the master in 1 case.*"stock_id":2'
    ):
        validate_rows([*valid_rows, (2, date(2026, 1, 1))])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
