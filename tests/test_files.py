"""Test file sources, sinks and the scratch storage they use."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.hostile import NAN, EDGE_CASE_STRINGS
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
    settings,
    table,
    write_parquet,
)
from tripmill import storage
from tripmill.jobs.exports import try_write_delivery
from tripmill.session import create_child_session, run_concurrently
from tripmill.sinks.dead_letters import quarantine
from tripmill.sinks.files import LOSSLESS_WRITE_OPTIONS, Sink, limit_partitions
from tripmill.sinks.runs import RunTable
from tripmill.sources.files import (
    FORMATS,
    LOSSLESS_READ_OPTIONS,
    Source,
    read_deliveries,
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_all_formats_round_trip_losslessly(spark, tmp_path, file_format):
    schema = "text string, at timestamp_ntz, amount double"
    rows = [
        (text, datetime(2021, 3, 14, 2, 30, 0, 123456), 1e-7)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        (None, None, None),
        (" padded ", datetime.min, NAN),
        ("null", datetime.max, 0.0),
    ]
    rows += [('"\0",', None, None)]
    sink = Sink(
        f"{tmp_path}/copy", file_format, options=LOSSLESS_WRITE_OPTIONS[file_format]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        sink.write(table(spark, schema, rows))
    source = Source(
        sink.path, file_format.upper(), LOSSLESS_READ_OPTIONS[file_format], schema
    )
    assert_rows_equal(source.read(spark), rows)


@pytest.mark.parametrize(("kind", "value"), [("string", "a"), ("long", 1)])
def test_single_column_csv_preserves_nulls(spark, tmp_path, kind, value):
    df = table(spark, f"x {kind}", [(value,), (None,), (None,)])
    sink = Sink(f"{tmp_path}/out", "csv")
    sink.write(df)
    assert_rows_equal(sink.read_back(spark, df.schema), collect_rows(df))
    assert_rows_equal(spark.read.csv(sink.path, df.schema), collect_rows(df))


def test_lossless_single_column_csv_distinguishes_null_from_empty_string(
    spark, tmp_path
):
    df = table(spark, "x string", [("",), (None,), ("a",)])
    Sink(f"{tmp_path}/out", "csv", options=LOSSLESS_WRITE_OPTIONS["csv"]).write(df)
    source = Source(f"{tmp_path}/out", "csv", LOSSLESS_READ_OPTIONS["csv"], df.schema)
    assert_rows_equal(source.read(spark), collect_rows(df))


def test_reader_options_control_column_names_and_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("product;month;revenue\na,b;2021-01-01;1.5\n")
    options = {"header": "true", "delimiter": ";"}
    untyped_df = Source(str(tmp_path), "csv", options).read(spark)
    inferred_df = Source(str(tmp_path), "csv", options | {"inferSchema": "true"}).read(
        spark
    )
    assert {dtype for _, dtype in untyped_df.dtypes} == {"string"}
    assert inferred_df.dtypes == [
        ("product", "string"),
        ("month", "date"),
        ("revenue", "double"),
    ]


def test_read_deliveries_merges_schemas_by_column_name(spark, tmp_path):
    old_path = write_parquet(tmp_path / "old.parquet", "a int, b int", [(1, 2)])
    new_path = write_parquet(
        tmp_path / "new.parquet", "c int, b int, a int", [(3, 2, 1)]
    )
    for paths in ([old_path, new_path], [new_path, old_path]):
        assert_rows_equal(
            read_deliveries(spark, *paths).select(*"abc"), [(1, 2, None), (1, 2, 3)]
        )


def test_csv_has_no_header_by_default(spark, tmp_path):
    Sink(f"{tmp_path}/out", "csv", max_files=1).write(spark.range(2))
    assert [
        (tmp_path / file).read_text() for file in get_data_file_mtimes(tmp_path)
    ] == ["0\n1\n"]


@pytest.mark.parametrize(
    ("mode", "works", "ids", "keeps_files"),
    [
        ("Overwrite", True, [1], False),
        ("APPEND", True, [0, 1], True),
        ("ignore", True, [0], True),
        ("errorIfExists", False, [0], True),
    ],
)
def test_save_modes_on_existing_table(spark, tmp_path, mode, works, ids, keeps_files):
    sink = Sink(f"{tmp_path}/table", mode=mode)
    assert try_write_delivery(spark.range(1), sink)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert try_write_delivery(spark.range(1, 2), sink) == works
    assert_rows_equal(spark.read.parquet(sink.path), zip(ids))
    assert (
        mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    ) == keeps_files


@pytest.mark.parametrize(("limit", "files"), [(1, 1), (4, 4), (9, 6), (0, 6), (-1, 6)])
def test_max_files_caps_file_count_and_preserves_rows(
    spark, tmp_path, limit, files, either_size
):
    Sink(f"{tmp_path}/out", max_files=limit).write(spark.range(60, numPartitions=6))
    rows_per_file = [
        collect_rows(pq.read_table(tmp_path / file))
        for file in get_data_file_mtimes(tmp_path)
    ]
    assert len(rows_per_file) == files
    assert sum(rows_per_file, []) == list(zip(range(60)))


def test_max_files_preserves_upstream_parallelism_and_cleans_up_scratch_data(
    spark, tmp_path
):
    scratch_dirs = {
        storage.get_scratch_root(spark),
        spark.sparkContext.getCheckpointDir(),
    } - {None}
    listings_before = [storage.list_dir(spark, directory) for directory in scratch_dirs]
    task_ids_df = spark.range(60, numPartitions=6).mapInArrow(
        _task_numbers(), "task long"
    )
    Sink(f"{tmp_path}/out", max_files=1).write(task_ids_df)
    assert spark.read.parquet(f"{tmp_path}/out").distinct().count() == 6
    assert [
        storage.list_dir(spark, directory) for directory in scratch_dirs
    ] == listings_before


def test_limit_partitions_does_not_materialize_plain_scan(spark, tmp_path, large):
    spark.range(60, numPartitions=6).write.parquet(f"{tmp_path}/in")
    source_df = spark.read.parquet(f"{tmp_path}/in")
    assert (
        limit_partitions(source_df.select("*"), 2).inputFiles()
        == source_df.inputFiles()
    )


def _task_numbers():
    def emit_task_ids(batches):
        for _ in batches:
            yield pa.record_batch({"task": [TaskContext.get().taskAttemptId()]})

    return emit_task_ids


def test_partitioned_overwrite_preserves_other_partitions(spark, tmp_path):
    sink = Sink(f"{tmp_path}/out", partition_by=["day"])
    sink.write(table(spark, "day int, n int", [(1, 1), (2, 1), (2, 1), (None, 1)]))
    mtimes_before = get_data_file_mtimes(tmp_path / "out/day=1")
    updates_df = table(spark, "day int, n int", [(2, 2), (None, 2), (3, 2)])
    sink.write(updates_df)
    assert_rows_equal(
        sink.read_back(spark, updates_df.schema), [(1, 1), (2, 2), (None, 2), (3, 2)]
    )
    assert get_data_file_mtimes(tmp_path / "out/day=1") == mtimes_before


def test_dead_letters_from_many_tasks_are_written_to_one_file(spark, tmp_path, large):
    quarantine(spark.range(40, numPartitions=40), str(tmp_path))
    assert len(get_data_file_mtimes(tmp_path)) == 1
    assert_rows_equal(spark.read.parquet(str(tmp_path)), zip(range(40)))


def test_retried_run_overwrites_only_its_own_dead_letters(spark, tmp_path):
    path, df = str(tmp_path), spark.range(1)
    quarantine(df, path, "007")
    quarantine(df, path, "second")
    mtimes_before = get_data_file_mtimes(tmp_path / "run_id=007")
    quarantine(df.limit(0), path, "second")
    assert collect_rows(RunTable(spark, path).read(df.schema)) == [(0, "007")]
    assert get_data_file_mtimes(tmp_path / "run_id=007") == mtimes_before


@pytest.mark.parametrize("run_id", ["", "..", "a/../../b", "a b"])
def test_run_id_validation_prevents_path_traversal(spark, tmp_path, run_id):
    with pytest.raises(ValueError, match="run id"):
        quarantine(spark.range(1), str(tmp_path), run_id)


def test_scratch_storage_uses_shared_dir_and_requires_one_on_cluster():
    assert storage.resolve_shared_folder("hdfs:///shared", "yarn") == "hdfs:///shared"
    assert storage.resolve_shared_folder("/shared", "local[2]") == "/shared"
    assert storage.resolve_shared_folder(None, "local[2]").startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.resolve_shared_folder(None, "yarn")


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    def create_scratch_dir() -> str:
        path = storage.new_scratch_path(spark, "test")
        storage.write_text(spark, f"{path}/note", "")
        return path

    unscoped_dir = create_scratch_dir()
    with pytest.raises(ZeroDivisionError), storage.scratch_scope():
        outer_dir = create_scratch_dir()
        with storage.scratch_scope():
            inner_dir = create_scratch_dir()
        assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)
        raise ZeroDivisionError
    assert storage.exists(spark, unscoped_dir) and not storage.exists(spark, outer_dir)


def test_child_session_inherits_conf_without_modifying_parent(spark):
    inherited_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.tripmill.rowsPerTask": "7",
    }
    with settings(spark, inherited_conf):
        conf_before = spark.conf.getAll
        child = create_child_session(spark, {"spark.sql.shuffle.partitions": "3"})
        assert spark.conf.getAll == conf_before
    assert (
        inherited_conf | {"spark.sql.shuffle.partitions": "3"}
    ).items() <= child.conf.getAll.items()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(counts) == [3, 6]
