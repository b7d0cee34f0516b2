import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from panelworks.files import FileSystem
from panelworks.schemas import BIGINT, STRING, struct
from panelworks.sources.parquet import ConcurrentWriteError, ParquetTable
from tests.compare import frame, rows

SCHEMA = struct(id=BIGINT, note=STRING)
EXISTING_ROWS = [(None, "no id"), (1, "old")]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "table")
    table.replace(frame(spark, SCHEMA, *EXISTING_ROWS))
    return table


def test_staged_rows_are_not_visible_to_readers(spark, table):
    table.stage(frame(spark, SCHEMA, (2, "new")))
    assert rows(ParquetTable(spark, table.path).read()) == EXISTING_ROWS


def test_concurrent_appends_all_commit(spark, table):
    def append_row(row_id):
        ParquetTable(spark, table.path).append(frame(spark, SCHEMA, (row_id, "new")))

    with ThreadPoolExecutor(10) as pool:
        list(pool.map(append_row, range(10, 20)))
    assert rows(ParquetTable(spark, table.path).read()) == EXISTING_ROWS + [
        (row_id, "new") for row_id in range(10, 20)
    ]


def test_rewrite_does_not_overwrite_concurrent_write(spark, table):
    def transform_with_conflict(current_df):
        ParquetTable(spark, table.path).append(frame(spark, SCHEMA, (2, "concurrent")))
        return current_df.withColumn("note", F.lit("rewritten"))

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_conflict)
    assert rows(table.read()) == [*EXISTING_ROWS, (2, "concurrent")]


def test_batch_append_is_idempotent_after_compaction(spark, table):
    table.append(frame(spark, SCHEMA, (2, "new")), batch_id=0)
    table.compact(max_folders=1)
    table.append(frame(spark, SCHEMA, (2, "new")), batch_id=0)
    assert rows(table.read()) == [*EXISTING_ROWS, (2, "new")]
    assert len(table.current().folders) == 1


def test_compaction_limits_folder_count_and_write_amplification(spark, tmp_path):
    table = ParquetTable(spark, tmp_path, SCHEMA)
    rows_rewritten = 0
    for row_id in range(40):
        table.append_records([{"id": row_id}])
        previous_version = table.current()
        table.compact(max_folders=4)
        rows_rewritten += table.current().rows_written * (
            table.current() != previous_version
        )
        assert len(table.current().folders) <= 4
    assert rows(table.read(), "id") == [(row_id,) for row_id in range(40)]
    assert rows_rewritten < 4 * 40


def test_reads_and_writes_succeed_without_oldest_manifests(spark, table, tmp_path):
    for row_id in (2, 3):
        table.append(frame(spark, SCHEMA, (row_id, "new")))
    pruned_path = shutil.copytree(
        table.path, tmp_path / "aged", ignore=shutil.ignore_patterns("00000000000[12]")
    )
    assert rows(ParquetTable(spark, pruned_path).read()) == [
        *EXISTING_ROWS,
        (2, "new"),
        (3, "new"),
    ]
    ParquetTable(spark, pruned_path).replace(frame(spark, SCHEMA, (4, "newest")))
    assert rows(ParquetTable(spark, pruned_path).read()) == [(4, "newest")]


def test_only_paths_unreferenced_by_retained_versions_are_expirable(spark, tmp_path):
    frame(spark, SCHEMA, *EXISTING_ROWS).write.parquet(f"{tmp_path}/export")
    table = ParquetTable(spark, tmp_path / "table", SCHEMA)
    table.adopt(f"{tmp_path}/export")
    for write in (table.replace, table.replace, table.append, table.stage):
        write(frame(spark, SCHEMA, (2, "new")))
    manifests = [f"{table.path}/versions/{version:012d}" for version in (1, 2, 3)]
    assert table.expirable(keep_versions=1) == [
        f"{table.path}/data/{table.version(2).folders[0]}",
        *manifests,
    ]
    assert table.expirable(keep_versions=3) == manifests[:1]


def test_append_raises_when_checkpoint_loss_resets_batch_id(spark, table):
    table.append(frame(spark, SCHEMA, (2, "new")), batch_id=5)
    with pytest.raises(RuntimeError, match="saved progress"):
        table.append(frame(spark, SCHEMA, (3, "newer")), batch_id=0)


def test_writes_non_nullable_columns_with_special_characters_in_names(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    table.replace(spark.range(3).selectExpr("count(*)", "1 AS `a.b`"))
    assert rows(table.read()) == [(3, 1)]


def test_only_first_folder_claim_succeeds(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    assert fs.claim(f"{tmp_path}/1", "note", "first")
    assert not fs.claim(f"{tmp_path}/1", "note", "second")
    assert [path.read_text() for path in tmp_path.rglob("note")] == ["first"]


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert rows(ParquetTable(spark, tmp_path, SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, tmp_path).read()
