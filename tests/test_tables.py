"""Test table commits, versioning, compaction and the shared scratch folder."""

import shutil
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from ledgerdock.jobs.compaction import compact, read_month
from ledgerdock.jobs.repair import repair_history
from ledgerdock.jobs.transactions import get_high_water_mark
from ledgerdock.plans import upkeep
from ledgerdock.schemas import COUNT, TRANSACTIONS, build_schema
from ledgerdock.sources import storage
from ledgerdock.sources.data_folder import STORED_TABLES, table_path
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.table import Table
from tests.rows import assert_same_rows, collect_rows, stored_transaction, table_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "numbers"), build_schema(id=COUNT))


def numbers(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_earlier_versions_stay_readable_and_can_be_restored(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(spark.range(9, 10))
    assert [numbers(table.read(table.version(n))) for n in range(3)] == [
        [0, 1],
        [0, 1, 2],
        [9],
    ]

    table.restore(1)

    assert numbers(Table.open(spark, table.location).read()) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, table):
    version_before = table.append(spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        table.append(
            spark.range(100).filter(assert_true(col("id") < 99, "bad row").isNull())
        )
    assert table.latest() == version_before and numbers(table.read()) == [0, 1]


def test_commit_based_on_stale_version_is_rejected(spark, table):
    stale_version = table.append(spark.range(1))
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.append(spark.range(5, 6), base=stale_version)
    assert numbers(table.read()) == [0, 1]


def test_append_once_is_idempotent_and_replace_part_overwrites(spark, table):
    assert numbers(table.append_once(spark.range(2), "a")) == [0, 1]
    assert numbers(table.append_once(spark.range(5, 9), "a")) == [0, 1]
    table.replace_part(spark.range(3, 4), "b")
    table.replace_part(spark.range(4, 5), "b")
    assert numbers(table.read()) == [0, 1, 4]


def test_copied_table_rebases_managed_paths_and_preserves_external_paths(
    spark, table, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "old 100%"))
    table.adopt(str(tmp_path / "old 100%"))
    table.append(spark.range(1, 2))

    copy = Table.open(spark, str(shutil.copytree(table.location, tmp_path / "copy")))

    external_part, managed_part = copy.latest().parts
    assert external_part == table.latest().parts[0] and managed_part.path.startswith(
        copy.location
    )
    assert numbers(copy.read()) == numbers(spark.sql(copy.as_sql())) == [0, 1]


def test_unused_folders_are_superseded_or_unpublished(spark, table):
    [superseded] = table.append(spark.range(1)).parts
    table.publish(
        table.latest(),
        table.write_parts(
            spark.range(2).selectExpr("id", "string(id) AS half"), "half"
        ),
    )
    [unpublished] = table.write_part(spark.range(1))

    assert table.unused_folders(keep=2) == [unpublished.path]
    assert table.unused_folders(keep=1) == sorted([superseded.path, unpublished.path])


def test_views_of_empty_tables_preserve_schema(spark, warehouse):
    warehouse.register("unloaded")
    assert spark.table("unloaded.accounts").dtypes == warehouse.accounts.read().dtypes
    assert spark.table("unloaded.accounts").isEmpty()


def test_create_raw_tables_is_idempotent(spark, data_dir):
    columns = collect_rows(upkeep.create_raw_tables(spark, data_dir))
    metadata = {(row["table_name"], row["column_name"]): row for row in columns}

    assert (
        len(metadata) == 33 and sum(row["required"] for row in metadata.values()) == 16
    )
    fields = ("position", "data_type", "required", "max_length")
    assert [metadata["transactions", "bsb"][field] for field in fields] == [
        3,
        "string",
        True,
        7,
    ]
    assert [metadata["accounts", "credit_limit"][field] for field in fields] == [
        8,
        "decimal(12,2)",
        False,
        None,
    ]
    assert [metadata["ingest_runs", "started_at"][field] for field in fields] == [
        7,
        "timestamp_ntz",
        False,
        None,
    ]
    for entity, table_name in STORED_TABLES.items():
        rows = table_rows(data_dir, table_name)
        for name in entity.schema.names:
            counts = metadata[entity.name, name]
            assert (counts["table_rows"], counts["filled_rows"]) == (
                len(rows),
                sum(r[name] is not None for r in rows),
            )


def test_compaction_metrics(spark, data_dir):
    rows_by_month = defaultdict(list)
    for row in table_rows(data_dir, "stored_transactions"):
        rows_by_month[row["transaction_date"].date().replace(day=1)].append(row)
    expected = [
        {
            "month": month,
            "transactions": len(rows),
            "loads_merged": len(
                {row["loaded_at"] and row["loaded_at"].date() for row in rows}
            ),
            "amount_total": sum(row["amount"] for row in rows),
            "first_date": min(row["transaction_date"] for row in rows),
            "last_date": max(row["transaction_date"] for row in rows),
        }
        for month, rows in rows_by_month.items()
    ]

    actual = collect_rows(upkeep.compact_transaction_store(spark, data_dir))

    assert all(1 <= row.pop("files_after") <= row.pop("files_before") for row in actual)
    assert_same_rows(actual, expected)


def test_compaction_preserves_rows_and_high_water_mark_and_skips_unchanged_months(
    spark, warehouse
):
    table = warehouse.transactions
    rows = [
        stored_transaction(str(n), datetime(2024, 1 + n % 2, 1 + n % 28))
        for n in range(200)
    ]
    table.append(
        create_small_dataframe(spark, rows[1:], TRANSACTIONS.schema).repartition(6)
    )
    _, february_part = compact(table, rows_per_file=30)[0].parts
    table.append(create_small_dataframe(spark, rows[:1], TRANSACTIONS.schema))

    version, _ = compact(table, rows_per_file=30)

    assert len(version.parts) == 2 and february_part in version.parts
    assert compact(table)[0] == version
    assert_same_rows(table.read(), rows)
    assert get_high_water_mark(table, version) == datetime(2024, 2, 28)
    january_df = read_month(table, date(2024, 1, 1))
    assert_same_rows(january_df, rows[::2])
    assert 1 < len(january_df.inputFiles()) <= 4
    dates = [
        row["transaction_date"]
        for row in collect_rows(spark.read.parquet(january_df.inputFiles()[0]))
    ]
    assert dates == sorted(dates)


def test_compaction_splits_month_by_bytes_sorted_per_task(spark, warehouse):
    table = warehouse.transactions
    narrow = [
        stored_transaction(f"n{n}", datetime(2024, 1, 1 + n % 28), description=None)
        for n in range(200)
    ]
    wide = [
        stored_transaction(
            f"w{n}", datetime(2024, 2, 1 + n % 28), description="x" * 1500
        )
        for n in range(200)
    ]
    table.append(
        create_small_dataframe(spark, narrow + wide, TRANSACTIONS.schema).repartition(6)
    )

    compact(table, bytes_per_file=100_000)

    assert [
        len(read_month(table, date(2024, month, 1)).inputFiles()) for month in (1, 2)
    ] == [1, 4]
    assert_same_rows(table.read(), narrow + wide)


def test_repair_preserves_rows_and_is_idempotent(warehouse, awkward_dir):
    warehouse.transactions.adopt(table_path(awkward_dir, "stored_transactions"))
    unchanged_columns = [
        "transaction_id",
        "account_id",
        "bsb",
        "transaction_date",
        "amount",
        "balance_after",
        "loaded_at",
    ]
    rows_before = collect_rows(warehouse.transactions.read().select(unchanged_columns))

    assert not repair_history(warehouse.transactions).isEmpty()
    assert repair_history(warehouse.transactions).isEmpty()
    assert_same_rows(
        warehouse.transactions.read().select(unchanged_columns), rows_before
    )


def test_temporary_folder_uses_configured_root_and_cleanup_preserves_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: str(tmp_path))
    (tmp_path / "somebody else's").touch()
    with storage.temporary_folder(spark, "step") as folder:
        storage.make_folder(spark, folder)
        assert Path(folder).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["somebody else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(session)
