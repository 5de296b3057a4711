"""Tests for the CLI and its settings. All tokens, hashes, hosts and passwords are synthetic."""

import json
import os
import pkgutil
import shutil
import subprocess
import sys
from importlib import import_module
from pathlib import Path

import pytest

import tradehall
from tests.shop import PRODUCT_ROWS, SECRET, USER_ROWS, document
from tests.support import assert_same_rows, at, create_df, collect_rows, write_extract
from tradehall import cli, schemas
from tradehall.catalog.loading import SEED_PRODUCTS
from tradehall.commands import COMMANDS
from tradehall.plans import housekeeping
from tradehall.purchases.checkout import SALES
from tradehall.settings import Settings
from tradehall.sources.warehouse import IcebergWarehouse
from tradehall.table import Table


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    """Provide a CLI runner that uses the test Spark session and ``warehouse`` and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setenv("TRADEHALL_WAREHOUSE", str(Path(warehouse.location).parent))
    monkeypatch.setenv("TRADEHALL_NAMESPACE", warehouse.namespace)
    monkeypatch.setenv("TRADEHALL_TOKEN_SECRET", SECRET)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="^0$"):
            parser.parse_args([command, "--help"])
        assert f"usage: tradehall {command}" in capsys.readouterr().out


def test_processes_share_catalog_and_return_expected_exit_codes(tmp_path):
    def run_in_subprocess(*args: str) -> int:
        env_overrides = {
            "TRADEHALL_WAREHOUSE": str(tmp_path),
            "PYTHONPATH": str(Path(__file__).parents[1]),
        }
        command = [sys.executable, "-m", "tradehall", *args]
        return subprocess.run(
            command, cwd=tmp_path, env=os.environ | env_overrides, timeout=300
        ).returncode

    assert run_in_subprocess("no-such-job") == 2
    assert run_in_subprocess("scan-products") == 1
    assert run_in_subprocess("init-products") == 0
    assert run_in_subprocess("add-product", "--document", document("chair")) == 0


def test_adds_raw_json_documents_from_argument_or_files(
    spark, run, shop, tmp_path, caplog
):
    (tmp_path / "sent").mkdir()
    for filename, payload in {
        "a": document("chair").replace(",", ",\n"),
        "b": document("chair"),
        "c": "{",
    }.items():
        (tmp_path / "sent" / filename).write_text(payload)
    assert (
        run(
            "add-product-files",
            "--files",
            tmp_path / "sent",
            "--output",
            tmp_path / "outcomes",
        )
        == 0
    )
    output_rows = spark.read.parquet(str(tmp_path / "outcomes")).collect()
    outcomes = [(row.file[-1], row.status, row.product_id) for row in output_rows]
    assert_same_rows(
        outcomes,
        [("a", "success", "chair"), ("b", "success", "chair"), ("c", "error", None)],
    )

    assert run("add-product", "--document", document("stool", price="dear")) == 1
    assert "price is not a number" in caplog.text
    assert shop.read(schemas.PRODUCTS).count() == len(PRODUCT_ROWS) + 2


def test_login_commands_fail_without_token_secret(
    run, shop, empty_dir, monkeypatch, caplog
):
    monkeypatch.delenv("TRADEHALL_TOKEN_SECRET")
    for command in (
        "open-sessions",
        "replay-registrations-and-logins",
        "stream-logins",
        "stream-sessions",
    ):
        assert run(command, "--logs", empty_dir) == 1
    assert caplog.text.count("TRADEHALL_TOKEN_SECRET is not set") == 4


def test_error_message_names_missing_input(run, caplog):
    assert run("ingest-products") == 1
    assert "--product-documents is not given" in caplog.text


def test_import_with_mismatched_schema_leaves_table_unchanged(run, shop, tmp_path):
    extract_dir = Path(
        write_extract(tmp_path / "extract", {schemas.VISITS: [(1, 1, None)]})
    )
    shutil.copy(extract_dir / "visits.parquet", extract_dir / "users.parquet")
    assert run("import-tables", "--tables", extract_dir, "--names", "users") == 1
    assert_same_rows(shop.read(schemas.USERS), USER_ROWS)


def test_new_customer_purchases_ingested_product_end_to_end(
    spark, run, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setenv("TRADEHALL_PASSWORD_HASH_B", "hash-b")
    setup_logs_dir = write_extract(
        tmp_path / "morning",
        {
            schemas.REGISTRATIONS: [(1, at(), "dee", "hash-d", "customer")],
            schemas.LOGIN_ATTEMPTS: [
                (1, at(hours=1), "b", True),
                (2, at(hours=1), "dee", True),
            ],
            schemas.PRODUCT_DOCUMENTS: [(1, at(), document("chair"))],
        },
    )
    assert run("boot") == 0
    for command in ("register-users", "open-sessions", "ingest-products"):
        assert run(command, "--logs", setup_logs_dir) == 0

    tokens_by_user = dict(
        warehouse.read(schemas.SESSIONS).select("user_id", "session_token").collect()
    )
    purchase_logs_dir = write_extract(
        tmp_path / "evening",
        {schemas.PURCHASE_REQUESTS: [(1, at(hours=9), tokens_by_user[3], "chair")]},
    )
    assert run("stream-purchases", "--logs", purchase_logs_dir, "--require-open") == 0
    assert run("publish-purchases", "--logs", purchase_logs_dir) == 0
    [message] = Settings.from_environment().open_topic(spark).sent().collect()
    assert (
        json.loads(message.payload).items()
        >= {"customer_id": 3, "product_id": "chair", "seller_id": 2}.items()
    )

    assert run("export-products", "--folder", tmp_path / "export") == 0
    assert spark.read.text(str(tmp_path / "export")).count() == len(SEED_PRODUCTS) + 1


def test_report_applies_options_and_writes_output(spark, run, tmp_path):
    sales = [
        (f"sale-{second}", 1, "lamp", 2.0, 7, at(seconds=second))
        for second in (0, 20, 60)
    ]
    tables_dir = write_extract(tmp_path / "tables", {schemas.PURCHASES: sales})
    assert (
        run(
            "double-purchases",
            "--tables",
            tables_dir,
            "--within",
            30,
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")).select("sell_id"), [("sale-20",)]
    )


def test_housekeeping_compacts_table_and_topic_files(spark, run, warehouse):
    topic = Settings.from_environment().open_topic(spark)
    for i in range(2):
        warehouse.append(
            schemas.VISITS, create_df(spark, schemas.VISITS, [(i, 1, None)])
        )
        topic.send(create_df(spark, SALES, [(i, at(), 1, "lamp", f"sale-{i}", 2.0, 7)]))
    messages = collect_rows(topic.sent())

    assert run("compact-tables") == 0
    assert (
        len(warehouse.read(schemas.VISITS).inputFiles())
        == len(topic.sent().inputFiles())
        == 1
    )
    assert_same_rows(topic.sent(), messages)


def test_housekeeping_covers_every_output_table():
    # Skip the LLM corpus operators, which store nothing in the warehouse.
    module_names = [
        module_info.name
        for module_info in pkgutil.walk_packages(tradehall.__path__, "tradehall.")
    ]
    modules = [
        import_module(name)
        for name in module_names
        if not name.startswith("tradehall.llm")
    ]
    declared_tables = {
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Table)
    }
    registered_columns = {
        table.name: set(table.columns) for table in housekeeping.TABLES
    }
    for table in declared_tables - set(schemas.LOGS):
        assert set(table.columns) <= registered_columns[table.name]


def test_settings_configure_iceberg_catalog_and_hide_credentials_in_repr(spark):
    settings = Settings.from_environment(
        {
            "TRADEHALL_WAREHOUSE": "s3a://example/warehouse",
            "TRADEHALL_ICEBERG_NAMESPACE": "lake.db",
            "TRADEHALL_S3_ENDPOINT": "https://store.example",
            "TRADEHALL_DATABASE_PASSWORD": "made-up-password",
            "TRADEHALL_TOKEN_SECRET": SECRET,
            "TRADEHALL_PASSWORD_HASH_A": "made-up-hash",
        }
    )
    assert (
        settings.spark_settings()["spark.sql.catalog.lake.warehouse"]
        == "s3a://example/warehouse"
    )
    assert (
        settings.spark_settings()["spark.hadoop.fs.s3a.endpoint"]
        == "https://store.example"
    )
    assert isinstance(settings.open_warehouse(spark), IcebergWarehouse)
    assert settings.password_hashes == {"a": "made-up-hash"}
    assert "made-up" not in repr(settings)
