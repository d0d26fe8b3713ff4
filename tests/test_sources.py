from __future__ import annotations

import os
import random
import uuid
from decimal import Decimal
from types import SimpleNamespace

import pytest

from duesight import (
    CatalogSources,
    DatabaseSettings,
    DatabaseSources,
    DuesightError,
    ExtractSources,
    MissingTableError,
    ParquetSources,
    Scope,
    SourceError,
    build_report,
)
from duesight.operators.relational import with_columns
from duesight.plans.extracts import land_extracts
from duesight.queries.accounts import base_accounts
from duesight.queries.inputs import DEFAULT_REQUEST
from duesight.session import new_work_folder, shared_folder
from duesight.sources import schemas
from duesight.sources.conform import conform_to_schema, union_feeds
from duesight.sources.database import DATABASE_TABLE_NAMES
from duesight.sources.formats import FORMATS, read_files, write_files
from duesight.sources.uploads import UploadIngest
from tests.comparison import assert_same_rows, get_data_dir
from tests.rows import make_voice_call, make_df, values

JUNE_PERIOD = DEFAULT_REQUEST.period


def test_union_feeds_conforms_columns_by_name(spark):
    calls_df = make_df(
        spark,
        schemas.VOICE_CALLS,
        [make_voice_call(1, 2, "ptp", deposition="d", conclusion="c")],
    )
    drifted_df = (
        calls_df.withColumnsRenamed(
            {"deposition": "Disposition", "loanmstid": "LOANMSTID"}
        )
        .selectExpr(
            "'x' AS extra",
            "CAST(calltried AS STRING) AS CallTried",
            "* EXCEPT (calltried)",
        )
        .drop("conclusion")
    )
    union_df = union_feeds({"a": calls_df, "b": drifted_df}, schemas.VOICE_CALLS)
    row = tuple(calls_df.first())
    assert union_df.dtypes[1:] == calls_df.dtypes
    assert_same_rows(union_df.collect(), [("a", *row), ("b", *row[:-1], None)])


def test_conform_to_schema_rejects_missing_or_ambiguous_columns(spark):
    calls_df = make_df(spark, schemas.VOICE_CALLS, [])
    with pytest.raises(
        SourceError, match=r"voicebot_history lacks the required columns \['callid'\]"
    ):
        conform_to_schema(calls_df.drop("callid"), schemas.VOICE_CALLS)
    with pytest.raises(SourceError, match="differ only in case"):
        conform_to_schema(
            calls_df.selectExpr("*", "callid AS CALLID"), schemas.VOICE_CALLS
        )


def test_parquet_reader_validates_stored_schema(spark, tmp_path):
    calls_df = make_df(
        spark, schemas.VOICE_CALLS, [make_voice_call(1, 2, deposition="ptp")]
    )
    calls_df.withColumnRenamed("deposition", "Disposition").write.parquet(
        f"{tmp_path}/a b/voicebot_history.parquet"
    )
    calls_df.drop("recording").write.parquet(f"{tmp_path}/c/voicebot_history.parquet")
    assert (
        ParquetSources(spark, f"{tmp_path}/a b").read(schemas.VOICE_CALLS).collect()
        == calls_df.collect()
    )
    with pytest.raises(
        SourceError, match=r"lacks the required columns \['recording'\]"
    ):
        ParquetSources(spark, f"{tmp_path}/c").read(schemas.VOICE_CALLS)


def test_missing_responses_table_is_logged(spark, tmp_path, caplog):
    assert Scope(
        ParquetSources(spark, str(tmp_path)), DEFAULT_REQUEST
    ).responses.isEmpty()
    assert "going on without responses" in caplog.text


def test_read_scope_prunes_partitions_outside_period(spark, awkward, tmp_path):
    parquet_sources = ParquetSources(spark, awkward)
    payments_df = with_columns(
        parquet_sources.read(schemas.PAYMENTS), day="CAST(collecteddate AS DATE)"
    )
    payments_df.write.partitionBy("bankmstid", "day").parquet(
        f"{tmp_path}/payments.parquet"
    )
    # This file is deliberately corrupt, so the read fails unless its partition is pruned.
    (
        tmp_path / "payments.parquet/bankmstid=53/day=2026-05-31/part-x.parquet"
    ).write_text("not Parquet")
    scoped_df = ParquetSources(spark, str(tmp_path), day_partition="day").read_scope(
        schemas.PAYMENTS, 53, JUNE_PERIOD
    )
    assert_same_rows(
        scoped_df.collect(),
        parquet_sources.read_scope(schemas.PAYMENTS, 53, JUNE_PERIOD).collect(),
    )


def test_catalog_sources_read_registered_tables(spark, awkward):
    parquet_sources = ParquetSources(spark, awkward)
    for table in (schemas.LIVE_UPLOADS, schemas.ARCHIVED_UPLOADS, schemas.LOANS):
        parquet_sources.read(table).createOrReplaceGlobalTempView(table.name)
    catalog_sources = CatalogSources(spark, "global_temp")
    assert_same_rows(
        base_accounts(spark, catalog_sources).collect(),
        base_accounts(spark, parquet_sources).collect(),
    )
    with pytest.raises(MissingTableError):
        catalog_sources.read(schemas.PAYMENTS)


@pytest.mark.parametrize("file_format", FORMATS)
def test_arbitrary_text_round_trips(spark, tmp_path, file_format):
    rng = random.Random(0)
    tokens = [
        *" \t\r\n\",\\#'|a0é😀\x00\N{BYTE ORDER MARK}\N{LINE SEPARATOR}",
        "\r\n",
        '""',
        "null",
        "\\N",
    ]
    texts = [None, "", "x" * 100_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(2000)]
    input_df = spark.createDataFrame(
        [(text, None, text) for text in texts], "a STRING, b INT, c STRING"
    )
    write_files(input_df, f"{tmp_path}/out", file_format)
    result_df = read_files(spark, f"{tmp_path}/out", file_format, input_df.schema)
    assert_same_rows(result_df.collect(), input_df.collect())


def test_upload_files_are_validated_and_ingested_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_csv(filename: str, *records: str) -> None:
        (input_dir / filename).write_text(
            "\n".join([",".join(schemas.LIVE_UPLOADS.columns), *records])
        )

    # Synthetic uploads; all but the first record are deliberately invalid.
    write_csv(
        "first.csv",
        '007," Ann, ""A""",,"",,,53,,1.50,2,3,2026-06-01 10:00:00.000001',
        " ,,,,,,53,,1,2,3,2026-06-01",
        "B,,,,,,,,1,2,3,2026-06-01",
        "C,,,,,,53,,1,2,3,soon",
        "D,,,,,,53,,1,n/a,3,2026-06-01",
    )
    ingest = UploadIngest(spark, str(tmp_path))
    ingest.load(str(input_dir))
    ingest.load(str(input_dir))
    (accepted,) = ingest.accepted.read().collect()
    assert accepted[:4] == ("007", ' Ann, "A"', None, "")
    assert (accepted.overdueamount, accepted.inserted_date.microsecond) == (
        Decimal("1.50"),
        1,
    )
    rejected = values(ingest.quarantine.read(), "disbursementid", "verdict")
    assert rejected == [
        (" ", "no_account"),
        ("B", "no_bank"),
        ("C", "no_time"),
        ("D", "bad_amount"),
    ]

    write_csv(
        "second.csv",
        "E,,,,,,53,,1,2,3,2026-06-02",
        "F,cut",
        "G,,,,,,53,,1,2,3,2026-06-02,x",
    )
    os.utime(input_dir / "second.csv", (10**9, 10**9))
    UploadIngest(spark, str(tmp_path)).load(str(input_dir))
    assert values(ingest.accepted.read(), "disbursementid") == ["007", "E"]
    assert values(ingest.verdicts(), "disbursementid", "verdict")[-3:] == [
        ("E", "accepted"),
        ("F", "no_bank"),
        ("G", "malformed"),
    ]
    assert ingest.verdicts().count() == 8


def test_ingest_handles_mixed_line_endings(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for account, line_ending in {"LF": "\n", "CRLF": "\r\n"}.items():
        records = [
            ",".join(schemas.LIVE_UPLOADS.columns),
            f"{account},,,,,,53,,1,2,3,2026-06-02",
            "",
        ]
        (input_dir / f"{account}.csv").write_bytes(line_ending.join(records).encode())
    ingest = UploadIngest(spark, str(tmp_path))
    ingest.load(str(input_dir))
    assert values(ingest.accepted.read(), "disbursementid") == ["CRLF", "LF"]


def copy_to_database(spark, data_dir: str, tables) -> str:
    """Copy ``tables`` to a new in-memory Derby database in this JVM and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    jvm_timezone = spark._jvm.java.util.TimeZone.getDefault().getID()
    for table in tables:
        df = ParquetSources(spark, data_dir).read(table)
        # Spark writes TIMESTAMP_NTZ values as if they were UTC, and Derby stores them in the JVM time zone.
        ntz_cols = (name for name, dtype in df.dtypes if dtype == "timestamp_ntz")
        df = with_columns(
            df,
            **{
                name: f"convert_timezone('{jvm_timezone}', 'UTC', {name})"
                for name in ntz_cols
            },
        )
        df = df.toDF(*(name.title() for name in df.columns))
        df.write.jdbc(
            f"{url};create=true",
            f'"{DATABASE_TABLE_NAMES.get(table.name, table.name)}"',
        )
    return url


@pytest.fixture(scope="module")
def database(spark, awkward) -> str:
    return copy_to_database(spark, awkward, [schemas.PAYMENTS, schemas.LOANS])


def test_report_matches_across_parquet_database_and_extract_sources(spark, tmp_path):
    parquet_scope = Scope(
        ParquetSources(spark, get_data_dir("sf0.001")), DEFAULT_REQUEST
    )
    url = copy_to_database(spark, get_data_dir("sf0.001"), schemas.SOURCE_TABLES)
    database_scope = Scope(
        DatabaseSources(spark, DatabaseSettings(url)),
        DEFAULT_REQUEST,
        parquet_scope.vocabulary,
    )
    land_extracts(database_scope, str(tmp_path))
    extract_scope = Scope(
        ExtractSources(spark, str(tmp_path)), DEFAULT_REQUEST, parquet_scope.vocabulary
    )
    expected = build_report(parquet_scope).collect()
    assert_same_rows(build_report(database_scope).collect(), expected)
    assert_same_rows(build_report(extract_scope).collect(), expected)


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(
    "table", [schemas.PAYMENTS, schemas.LOANS], ids=lambda table: table.name
)
def test_database_reads_return_all_rows_for_any_partition_count(
    spark, awkward, database, table, partitions
):
    parquet_sources = ParquetSources(spark, awkward)
    database_sources = DatabaseSources(
        spark, DatabaseSettings(database, {}, partitions)
    )
    scoped_df = database_sources.read_scope(table, 53, JUNE_PERIOD)
    assert scoped_df.rdd.getNumPartitions() == partitions
    assert_same_rows(
        scoped_df.collect(),
        parquet_sources.read_scope(table, 53, JUNE_PERIOD).collect(),
    )
    assert_same_rows(
        database_sources.read(table).collect(), parquet_sources.read(table).collect()
    )


def test_database_failures_raise_descriptive_errors(spark, database):
    with pytest.raises(MissingTableError, match='no table "Response"'):
        DatabaseSources(spark, DatabaseSettings(database)).read(schemas.RESPONSES)
    with pytest.raises(
        SourceError, match="cannot read payments from the database: .*not found"
    ):
        DatabaseSources(spark, DatabaseSettings("jdbc:derby:memory:absent")).read(
            schemas.PAYMENTS
        )
    with pytest.raises(SourceError, match="url is not set"):
        DatabaseSources(spark)


def test_database_settings_load_from_session_config(spark):
    session = spark.newSession()
    # Dummy password, used only in this test.
    options = {
        "url": "jdbc:x",
        "partitions": "3",
        "password": "open-sesame",
        "table.payments": "a.Paid",
    }
    for key, value in options.items():
        session.conf.set(f"spark.duesight.jdbc.{key}", value)
    db_settings = DatabaseSettings.from_session(session)
    assert (db_settings.url, db_settings.partitions, db_settings.properties) == (
        "jdbc:x",
        3,
        {"password": "open-sesame"},
    )
    assert (
        db_settings.table_names["payments"],
        db_settings.table_names["loanmst"],
    ) == ("a.Paid", "LoanMst")
    assert "open-sesame" not in repr(db_settings)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_work_folder(spark, "x").startswith(spark.sparkContext.getCheckpointDir())
    assert new_work_folder(spark, "x") != new_work_folder(spark, "x")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DuesightError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
