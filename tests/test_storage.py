from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staycast.sources import files
from staycast.sources.stored_tables import (
    AppendTable,
    SnapshotTable,
    TotalsTable,
    UpsertTable,
)
from staycast.sources.tables import create_small_table, write_table
from staycast.sources.versions import VersionedFolder
from staycast.sources.workspace import ScratchFolder, get_shared_folder


def make_key_value_df(spark, *rows):
    return create_small_table(spark, rows, "key string, value int")


def test_version_is_not_visible_until_committed(spark, tmp_path):
    folder = VersionedFolder(spark, f"{tmp_path}/new folder")
    with pytest.raises(RuntimeError), folder.commit() as version:
        spark.range(1).write.parquet(version.path)
        raise RuntimeError("stopped")
    assert folder.latest() is None
    for version_no in (1, 2):
        with folder.commit():
            assert folder.find(version_no) is None
        assert folder.latest().number == version_no
    with pytest.raises(ValueError, match="after version 2"), folder.commit(1):
        pass


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_parts=2)
    expected = {}
    for batch_no, keys in enumerate([["a", None], ["b", None], [], ["a", "c"], [None]]):
        table.upsert(
            make_key_value_df(spark, *[(key, batch_no) for key in keys]), batch_no
        )
        expected.update(dict.fromkeys(keys, batch_no))
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)
    assert len(list(tmp_path.glob("v*/combined"))) == 1
    table.upsert(make_key_value_df(spark, ("a", 99)), 3)
    assert dict(table.read().collect()) == expected
    assert table.applied() == [0, 1, 2, 3, 4]


def test_upsert_tracks_previous_values_without_scanning_base_data(
    spark, tmp_path, monkeypatch
):
    def make_batch(ids_df, value):
        return ids_df.selectExpr(
            "id", f"{value} AS value", "CAST(NULL AS INT) AS before"
        )

    table = UpsertTable(
        spark, str(tmp_path), ["id"], max_parts=2, previous={"before": "value"}
    )
    scanned, original_scan = [], table._scan
    monkeypatch.setattr(
        table, "_scan", lambda parts: scanned.extend(parts) or original_scan(parts)
    )
    table.upsert(make_batch(spark.range(100_000), 0), 0)
    for batch_no, ids in enumerate([(-1, 1, 2, 3), (2, 3), (3, 4)], start=1):
        table.upsert(
            make_batch(create_small_table(spark, zip(ids), "id long"), batch_no),
            batch_no,
        )
    assert scanned and not any(name.startswith("v000000000") for name, _ in scanned)
    expected = [(-1, 1, None), (0, 0, None), (1, 1, 0), (2, 2, 1), (3, 3, 2), (4, 3, 0)]
    assert sorted(table.read().filter("id < 5").collect()) == expected


def test_small_batches_do_not_read_or_rewrite_base_data(spark, tmp_path):
    input_files = []

    def sum_amounts(df):
        input_files.extend(df.inputFiles())
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    table = TotalsTable(spark, str(tmp_path), sum_amounts, max_parts=3)
    table.add(spark.range(100_000).withColumn("amount", F.col("id")), 0)
    for batch_no in range(1, 6):
        table.add(spark.range(1, 2, 1, 1).withColumn("amount", F.col("id")), batch_no)
    assert input_files and not any("v000000000" in path for path in input_files)
    assert len(table.superseded()) == 4
    assert sorted(table.read().filter("id < 3").collect()) == [(0, 0), (1, 6), (2, 2)]


def test_version_lookup_avoids_directory_listing_and_probes_few_files(
    spark, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_no in range(0, 200, 2):
        with folder.commit(version_no):
            pass
    probed_paths, locate = [], files.locate
    monkeypatch.setattr(
        files, "locate", lambda *args: probed_paths.append(args[1]) or locate(*args)
    )
    assert folder.latest().number == 198 and len(probed_paths) < 16
    assert not any("*" in path for path in probed_paths)
    assert [bool(folder.find(n)) for n in (0, 71, 72, 199)] == [
        True,
        False,
        True,
        False,
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        path, *_ = scratch.stage(spark.range(3)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_failed_write_leaves_table_readable_and_retry_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), 1)
    with pytest.raises(Exception, match="stopped"):
        table.append(spark.range(1).filter(F.raise_error("stopped").isNull()), 2)
    assert table.read().count() == 2
    for _ in range(2):
        table.append(spark.range(3), 2)
    assert table.read().count() == 5


def test_snapshot_replace_overwrites_only_specified_dates(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    may, june, july = (date(2025, month, 25) for month in (5, 6, 7))
    schema = "as_of date, value int"
    table.replace(
        create_small_table(spark, [(may, 1), (june, 1), (july, 1)], schema),
        [may, june, july],
    )
    table.replace(create_small_table(spark, [(june, 2)], schema), [june])
    table.replace(create_small_table(spark, [], schema), [july])
    assert sorted(table.read().collect()) == [(may, 1), (june, 2)]


def test_write_table_fails_if_path_exists(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(2), f"{tmp_path}/table")


def test_shared_folder_does_not_fall_back_to_temp_dir():
    def make_cluster_session(conf):
        sc = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert (
        get_shared_folder(make_cluster_session(warehouse_conf))
        == "hdfs:///warehouse/checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            make_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
            )
        )
