"""Tests for warehouse reads, stored tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit, unix_seconds

from parkpulse.measures.intake import count_new_members, reactivated
from parkpulse.sources.files import Folder
from parkpulse.sources.published import publish
from parkpulse.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from parkpulse.sources.scratch import CHECKPOINT_SETTING, materialize, shared_folder
from parkpulse.sources.warehouse import Warehouse, table_path
from parkpulse.streaming.pass_feed import stream_reactivated
from tests.support import (
    PARK,
    assert_matches_definition,
    day,
    event_row,
    membership_row,
    collect_sorted,
    settings,
)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    invalid_df = spark.range(1).selectExpr(
        "id AS sk_customer", "'1990-01-01' AS birthdate"
    )
    with pytest.raises(
        SchemaError, match="birthdate is string, not date; dwiscurrentflag is miss"
    ):
        conform_to_schema("dim_customer", invalid_df)


def test_int_keys_and_ntz_timestamps_are_cast_to_schema_types(spark):
    source_df = spark.sql(
        "SELECT 7 AS sk_ticket, 1 AS sk_location, current_date() AS sk_date, 1 AS sk_eventtype,"
        " TIMESTAMP_NTZ '1970-01-02 00:00:00' AS loaded_at"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        conformed_df = conform_to_schema("fact_pass_event", source_df)
        assert (
            conformed_df.schema.simpleString()
            == SCHEMAS["fact_pass_event"].simpleString()
        )
        assert collect_sorted(conformed_df, "sk_ticket", unix_seconds("loaded_at")) == [
            (7, 86_400)
        ]


def test_reads_catalog_with_custom_table_names_and_uppercase_columns(spark, messy_dir):
    file_warehouse = Warehouse.from_folder(spark, messy_dir)
    table_names = {"fact_membership": "member_rows", "dim_location": "park_versions"}
    for table, view in table_names.items():
        df = file_warehouse[table].drop("loaded_at", "region")
        df.toDF(*map(str.upper, df.columns)).createOrReplaceTempView(view)
    counts_df = count_new_members(Warehouse.from_catalog(spark, table_names))
    assert_matches_definition(counts_df, "new_members", messy_dir)


@pytest.mark.parametrize("job", [reactivated, stream_reactivated])
def test_reads_fact_table_partitioned_by_schema_and_extra_columns(
    spark, warehouse_of, job
):
    warehouse_dir = warehouse_of(
        fact_pass_event=[event_row(1, "2025-03-10", "Reactivated")]
    )
    events_df = materialize(
        Warehouse.from_folder(spark, warehouse_dir)["fact_pass_event"]
    )
    events_df.withColumn("delivery", lit("nightly")).write.parquet(
        table_path(warehouse_dir, "fact_pass_event"),
        "overwrite",
        ["delivery", "sk_date", "sk_location"],
    )
    assert collect_sorted(job(spark, warehouse_dir)) == [("2025-03-31", PARK, 1)]


def test_loaded_before_cutoff_is_midnight_utc_and_pushed_down(
    spark, warehouse_of, capsys
):
    load_times = ["2026-05-14 23:59:59.999999", "2026-05-15 00:00"]
    rows = [
        membership_row(n, None, loaded_at=load_time)
        for n, load_time in enumerate(load_times)
    ]
    warehouse = Warehouse.from_folder(spark, warehouse_of(fact_membership=rows))
    with settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        as_of_warehouse = warehouse.loaded_before(day("2026-05-15"))
        assert collect_sorted(as_of_warehouse["fact_membership"], "sk_ticket") == [(0,)]
    as_of_warehouse["fact_membership"].explain("formatted")
    assert "LessThan(loaded_at" in capsys.readouterr().out


def test_published_directory_contains_only_last_successful_write(spark, tmp_path):
    destination = f"{tmp_path}/report"
    publish(spark.range(2), destination)
    publish(spark.range(5, 6), destination)
    with pytest.raises(SparkRuntimeException):
        publish(spark.range(9).where(assert_true(col("id") < 8).isNull()), destination)
    assert duckdb.sql(f"FROM '{destination}/**/*.parquet'").fetchall() == [(5,)]
    previous_output = duckdb.sql(f"FROM '{tmp_path}/_replaced/*/*.parquet' ORDER BY 1")
    assert previous_output.fetchall() == [(0,), (1,)]


def test_version_cannot_be_committed_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.names() == ["1.json"]
    assert folder.read_text("1.json") == "first"


def test_materialize_writes_to_configured_checkpoint_directory(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(uri.startswith(tmp_path.as_uri()) for uri in files)


def test_shared_folder_falls_back_to_local_directory_only_in_local_mode():
    def make_fake_session(master, checkpoint_dir=None):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert (
        shared_folder(make_fake_session("yarn", "hdfs:///set/in/code"))
        == "hdfs:///set/in/code"
    )
    assert Path(shared_folder(make_fake_session("local[8]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            shared_folder(make_fake_session(master))
