"""Tests for NDJSON reading, the table store, scratch space and the database export."""

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starchart.plans import jobs
from starchart.schema import STAR_TABLES
from starchart.scratch import (
    run_in_stages,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from starchart.sources.ndjson import read_non_blank_lines, number_lines, scan_files
from starchart.sources.store import TableStore
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows, read_table_rows, values


def read_lines(spark, path):
    return number_lines(scan_files(spark, path), [path])


@pytest.mark.parametrize("split_bytes", ["37", "1000", "128m"])
def test_line_numbers_are_independent_of_splits_and_line_endings(
    spark, tmp_path, split_bytes
):
    lines = [
        " " if n % 7 == 3 else f"\xe9{n}\N{LINE SEPARATOR}" + "x" * n for n in range(40)
    ]
    expected = []
    for name, line_ending in {
        "lf": "\n",
        "crlf": "\r\n",
        "deeper/c r+%41": "\r",
    }.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(line_ending.join(lines).encode("utf-8-sig"))
        expected += [
            (f"file:{path}", line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
    (tmp_path / "empty").touch()

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result_df = read_lines(spark, str(tmp_path))
    assert values(result_df, "source_file", "source_line", "raw_line") == sorted(
        expected
    )


def test_blank_lines_are_numbered_but_not_returned(spark, tmp_path):
    path = tmp_path / "feed.ndjson.gz"
    path.write_bytes(gzip.compress(b"\n one \n\t\n\ntwo"))
    result_df = read_non_blank_lines(spark, str(path))
    assert values(result_df, "source_line", "line_text") == [(2, "one"), (5, "two")]


def test_reads_file_split_across_partition_directories(spark, tmp_path):
    for first_line, text in {1: "a\nb\n", 3: "c\n"}.items():
        chunk_dir = (
            tmp_path / "source_file=site%2Fall.ndjson" / f"first_line={first_line}"
        )
        chunk_dir.mkdir(parents=True)
        (chunk_dir / "piece").write_text(text)
    actual = values(
        read_lines(spark, str(tmp_path)), "source_file", "source_line", "raw_line"
    )
    assert actual == [
        ("site/all.ndjson", line_number, line)
        for line_number, line in enumerate("abc", 1)
    ]


def test_file_names_invalid_as_directory_names_are_resolved_by_alias(spark, tmp_path):
    names_by_alias = {"1": "", "2": "long/" * 200}
    for alias in (*names_by_alias, "plain"):
        (tmp_path / f"source_file={alias}").mkdir()
        (tmp_path / f"source_file={alias}" / "piece").write_text(alias)
    lookup_df = spark.createDataFrame(
        names_by_alias.items(), "alias string, source_file string"
    )
    lookup_df.write.parquet(str(tmp_path / "_names"))
    actual = values(read_lines(spark, str(tmp_path)), "raw_line", "source_file")
    assert actual == [*names_by_alias.items(), ("plain", "plain")]


def test_missing_path_raises_but_empty_directory_does_not(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "absent"))


def test_drafts_become_visible_atomically_on_publish(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.save("a", spark.range(1))
    drafts = [store.write(name, spark.range(3)) for name in ("a", "b")]
    store_before = TableStore(spark, str(tmp_path))
    store.publish(drafts)
    store_after = TableStore(spark, str(tmp_path))

    assert (store_before.read("a").count(), "b" in store_before) == (1, False)
    assert (store_after.read("a").count(), store_after.read("b").count()) == (3, 3)


def test_append_with_same_label_does_not_duplicate_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for label, start in [("first", 0), ("second", 5), ("second", 7)]:
        store.publish(
            append=[store.write("log", spark.range(start, start + 1))], label=label
        )
    assert values(store.read("log"), "id") == [0, 7]


def test_revisions_replace_all_rows_per_key_before_and_after_compaction(
    spark, tmp_path
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "value int, name string")

    store = TableStore(spark, str(tmp_path))
    store.save(
        "space.a", make_df((1, "kept"), (1, "kept"), (1, "x"), (2, "x"), (1, "y"))
    )
    for updates in ([(3, "x"), (3, "y")], [], [(4, "y"), (5, "y"), (4, "new")]):
        store.publish([store.write_revision("space.a", make_df(*updates), ["name"])])
    store.register_view("space.a", prefix="revised_")
    uncompacted_dfs = [store.read("space.a"), spark.table("revised_space.a")]
    assert (store.compact(), store.compact()) == (["space.a"], [])

    expected = [(1, "kept"), (1, "kept"), (3, "x"), (4, "new"), (4, "y"), (5, "y")]
    assert all(
        values(df, *df.columns) == expected
        for df in [*uncompacted_dfs, store.read("space.a")]
    )
    assert len(store.obsolete_folders()) == 4


def test_obsolete_folders_lists_only_unreferenced_folders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    replaced, current, unpublished = (
        store.write("space.a", spark.range(1)) for _ in range(3)
    )
    store.publish([replaced])
    store.publish([current])
    expected = sorted(
        f"{store.root}/{draft.folder}" for draft in (replaced, unpublished)
    )
    assert store.obsolete_folders() == expected


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("a", spark.range(2))
    assert TableStore(spark, str(tmp_path)).read("a").count() == 1


def test_scratch_scope_deletes_only_files_materialized_inside_it(spark):
    def get_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        inner_file = get_input_file(materialize(spark.range(1)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_run_in_stages_keeps_only_input_and_final_result(spark, tmp_path):
    session = spark.newSession()
    scratch_dir_counts = []
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    def double_ids(df):
        scratch_dir_counts.append(len(list(tmp_path.glob("*/*"))))
        return materialize(df).selectExpr("2 * id AS id")

    input_df = materialize(session.range(3))
    assert values(run_in_stages(input_df, [double_ids] * 3), "id") == [0, 8, 16]
    assert values(input_df, "id") == [0, 1, 2]
    assert scratch_dir_counts == [1, 2, 2] and len(list(tmp_path.glob("*/*"))) == 2


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "rows").startswith("hdfs:///shared/app/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "rows")


def test_database_export_profiles_round_tripped_tables(spark, folder):
    expected = []
    for table in STAR_TABLES:
        rows = read_table_rows(folder, table.name)
        for column, data_type in table.columns.items():
            non_null_values = [row[column] for row in rows if row[column] is not None]
            expected.append(
                {
                    "table_name": table.name,
                    "column_name": column,
                    "row_count": len(rows),
                    "null_count": len(rows) - len(non_null_values),
                    "distinct_count": len(set(non_null_values)),
                    "max_length": (
                        max(map(len, non_null_values), default=None)
                        if data_type == "string"
                        else None
                    ),
                }
            )
    assert_same_rows(jobs.database_export(spark, folder), expected)
