from pathlib import Path

import duckdb
import pytest

from cellwave import InputError
from cellwave.sinks import published
from cellwave.sinks.csv_tabs import CsvTab, add_line_numbers
from cellwave.sinks.published import open_table
from cellwave.sinks.tables import KeyedTable, SnapshotTable
from tests.support.compare import assert_same_rows


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_store_overwrites_entire_table(spark, destination, file_format):
    destination.store("t", create_key_value_df(spark, (1, "a"), (2, "b")), file_format)
    destination.store(
        "t", create_key_value_df(spark, (3, ' c,"\n')).select("value"), file_format
    )
    assert_same_rows(destination.snapshot("t", file_format).read(), [(' c,"\n',)])


def test_uncommitted_write_is_ignored(spark, destination):
    table = SnapshotTable(spark, destination.path("t"))
    table.replace(create_key_value_df(spark, (1, "a")))
    first_version_dir = table.current_folder()
    uncommitted_dir = Path(table.path) / "00000002-full"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_bytes(b"cut off")

    assert_same_rows(table.read(), [(1, "a")])
    table.replace(table.read().selectExpr("key + 1 AS key", "value"))
    assert_same_rows(table.read(), [(2, "a")])
    assert table.superseded() == [str(uncommitted_dir), first_version_dir]
    assert Path(first_version_dir).exists()


def read_keys_recursively(path):
    """Read keys from all Parquet files under `path` recursively, as an external reader would."""
    return duckdb.read_parquet(f"{path}/**/*.parquet").select("key").fetchall()


def test_published_path_holds_only_latest_snapshot_and_preserves_unmanaged_files(
    spark, destination
):
    table = destination.snapshot("t")
    table.replace(create_key_value_df(spark, (1, "a"), (2, "b")))
    table.replace(table.read().filter("key = 2"))
    assert read_keys_recursively(table.path) == [(2,)]
    unmanaged_file = Path(table.path) / "notes.txt"
    unmanaged_file.write_text("mine")
    table.replace(create_key_value_df(spark, (3, "c")))

    assert (
        read_keys_recursively(table.path) == [(3,)]
        and unmanaged_file.read_text() == "mine"
    )
    assert [
        sorted(read_keys_recursively(version_dir)) for version_dir in table.earlier()
    ] == [[(2,)], [(1,), (2,)]]


def test_store_rejects_path_written_by_another_program(spark, destination):
    create_key_value_df(spark, (1, "a")).write.parquet(destination.path("t"))
    with pytest.raises(InputError, match="another program"):
        destination.store("t", create_key_value_df(spark, (2, "b")))
    assert read_keys_recursively(destination.path("t")) == [(1,)]


def test_publish_recovers_from_failure_between_directory_moves(
    spark, destination, monkeypatch
):
    table = destination.snapshot("t")
    original_move = published.move
    table.replace(create_key_value_df(spark, (1, "a")), batch_id=0)

    def fail_on_final_move(session, source, target):
        if target == table.path:
            raise OSError("stopped")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(published, "move", fail_on_final_move)
        table.replace(create_key_value_df(spark, (2, "b")), batch_id=1)
    assert destination.snapshot("t").holds_batch(1) and read_keys_recursively(
        table.path
    ) == [(2,)]


def test_expire_deletes_only_files_written_by_current_run(
    spark, destination, monkeypatch
):
    table = destination.snapshot("t")
    table.replace(create_key_value_df(spark, (0, "from an earlier run")))
    monkeypatch.setattr(published, "_written_in_this_run", set())
    for key in (1, 2, 3, 4):
        table.replace(create_key_value_df(spark, (key, "a")))
    retained_dir, modified_dir, expired_dir, previous_run_dir = table.earlier()
    (Path(modified_dir) / "notes.txt").write_text("mine")

    assert table.expire(keep=1) == [modified_dir, previous_run_dir]
    assert (
        table.earlier() == [retained_dir, modified_dir, previous_run_dir]
        and not Path(expired_dir).exists()
    )


def test_reading_missing_table_raises_input_error(destination):
    with pytest.raises(InputError, match="no table has been stored"):
        destination.snapshot("t").read()


def test_upsert_replaces_all_rows_for_matching_keys_only(
    spark, destination, as_if_large
):
    table = destination.keyed("t", ["key"])
    table.upsert(
        create_key_value_df(
            spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d"), (4, "e")
        )
    )
    table.upsert(
        create_key_value_df(spark, (1, "x"), (None, "y"), (None, "z"), (3, None)),
        remove="value IS NULL",
    )
    table.replace_keys(
        create_key_value_df(spark, (3, "back")),
        create_key_value_df(spark, (1, None), (3, None), (4, None)),
    )

    expected = [(2, "b"), (3, "back"), (None, "y"), (None, "z")]
    assert_same_rows(open_table(spark, table.path).read(), expected)
    with pytest.raises(InputError, match="changed in part"):
        destination.snapshot("t").read()
    table.compact()
    assert_same_rows(spark.read.parquet(table.current_folder()), expected)


def test_auto_compaction_preserves_last_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    for batch_id in range(3):
        table.upsert(
            create_key_value_df(spark, (batch_id % 2, str(batch_id))), batch_id=batch_id
        )
    assert_same_rows(spark.read.parquet(table.current_folder()), [(0, "2"), (1, "1")])
    assert table.holds_batch(2) and not table.holds_batch(3)


def test_append_is_idempotent_per_batch_id(spark, destination):
    for batch_id in (0, 1, 1):
        destination.appended("t").append(
            create_key_value_df(spark, (batch_id, "a")), batch_id
        )
    table = open_table(spark, destination.path("t"))
    assert_same_rows(table.read(), [(0, "a"), (1, "a")])
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "00000002-added-batch1"
    ]


def test_appended_batches_use_tiered_compaction(spark, destination, monkeypatch):
    monkeypatch.setattr("cellwave.sinks.tables.BATCHES_PER_MERGE", 2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 4, 5, 6):
        destination.appended("t").append(
            spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
    table = open_table(spark, destination.path("t"))
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(7)])
    suffixes = [
        Path(version_dir).name.partition("-")[2] for version_dir in table.folders()
    ]
    assert suffixes == ["added-batch6", "since4-batch5", "since0-batch3"]


def test_append_rejects_stale_batch_id_after_checkpoint_loss(spark, destination):
    table = destination.appended("t")
    table.append(create_key_value_df(spark, (1, "a")), batch_id=5)
    with pytest.raises(InputError, match="ahead of its stream"):
        table.append(create_key_value_df(spark, (1, "a")), batch_id=0)


def test_csv_tab_preserves_row_order_across_files(spark, tmp_path, as_if_large):
    tab = CsvTab(spark, str(tmp_path), records_per_file=7)
    tab.replace(
        spark.range(300).selectExpr("299 - id AS n", "'a\r\nb' AS text").orderBy("n")
    )
    assert len(list(Path(tab.current_folder()).glob("*.csv"))) > 40
    numbered_df = add_line_numbers(
        tab.read_located().selectExpr("*", "'t' AS tab")
    ).drop("tab")
    assert_same_rows(numbered_df, [(n, "a\r\nb", n + 2) for n in range(300)])
