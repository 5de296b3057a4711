"""Command-line interface. Options are generated from each command's function signature, so they stay in sync."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradehall.catalog.documents import InvalidDocumentError
from tradehall.commands import COMMANDS
from tradehall.schemas import INITIAL_PRODUCTS, LOGS, PURCHASE_MESSAGES, STORED_TABLES
from tradehall.session import build_session
from tradehall.settings import Settings, SettingsError
from tradehall.sources.extract import Extract, TableSource, read_files, stream_files
from tradehall.sources.scratch import scratch_scope
from tradehall.sources.warehouse import MissingTableError, UnfinishedWriteError
from tradehall.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

INPUTS = {"product_rows": INITIAL_PRODUCTS} | {
    table.name: table for table in (*STORED_TABLES, *LOGS)
}

# Parameters injected from the settings instead of being exposed as generated options.
_INJECTED_PARAMETERS = (
    "warehouse",
    "topic",
    "runner",
    "source",
    "password_hashes",
    "token_secret",
)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTION_BY_TYPE = {
    bool: {"action": "store_true"},
    str: {},
    int: {"type": int},
    float: {"type": float},
    Fraction: {"type": Fraction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradehall", description="Marketplace data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_options(subparser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="in place of TRADEHALL_WAREHOUSE"
    )
    parser.add_argument(
        "--logs", metavar="FOLDER", help="holds the request logs as <name>.parquet"
    )
    parser.add_argument(
        "--tables",
        metavar="FOLDER",
        help="holds tables to read in place of the warehouse's",
    )
    parser.add_argument(
        "--input-format",
        default="parquet",
        help="format of the inputs that are given by path",
    )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the result; else a preview is shown",
        )
        parser.add_argument("--output-format", default="parquet")
    if signature.return_annotation is StreamingQuery:
        parser.add_argument(
            "--checkpoint",
            metavar="FOLDER",
            help="by default a folder in the warehouse",
        )
        parser.add_argument(
            "--every",
            type=seconds,
            metavar="SECONDS",
            help="keep running, a batch this often",
        )

    for name, parameter in signature.parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name in INPUTS:
            parser.add_argument(
                flag, metavar="PATH", help="a file or folder with these rows"
            )
        elif name not in _INJECTED_PARAMETERS:
            param_type = parameter.annotation
            param_type = (
                typing.get_args(param_type)[0]
                if isinstance(param_type, types.UnionType)
                else param_type
            )
            is_required = parameter.default is parameter.empty
            help_text = (
                None
                if is_required or parameter.default is None
                else f"default: {parameter.default}"
            )
            parser.add_argument(
                flag,
                required=is_required,
                default=parameter.default,
                help=help_text,
                **_OPTION_BY_TYPE[param_type],
            )


@dataclass(frozen=True)
class _Invocation:
    """A single command invocation that resolves the function's arguments from CLI options and settings."""

    spark: SparkSession
    settings: Settings
    options: argparse.Namespace

    def run(self) -> None:
        function = COMMANDS[self.options.command]
        result = function(
            *map(self._argument, inspect.signature(function).parameters.values())
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None and self.options.output:
            result.write.save(self.options.output, self.options.output_format)
        elif result is not None:
            result.show()

    def _argument(self, parameter: inspect.Parameter) -> object:
        match parameter.name:
            case "warehouse":
                return self.settings.open_warehouse(self.spark)
            case "topic":
                return self.settings.open_topic(self.spark)
            case "password_hashes":
                return self.settings.password_hashes
            case "token_secret":
                return self.settings.needed("token_secret")
            case "runner":
                checkpoint = self.options.checkpoint or self.settings.folder(
                    f"checkpoints/{self.options.command}"
                )
                return StreamRunner(checkpoint, self.options.every)
            case "source":
                return self._source(parameter)
            case name if name in INPUTS:
                return self._input(parameter)
            case name:
                return getattr(self.options, name)

    def _source(self, parameter: inspect.Parameter) -> TableSource | None:
        if self.options.tables:
            return Extract(self.spark, self.options.tables)
        return (
            None
            if parameter.default is None
            else self.settings.open_database(self.spark)
        )

    def _input(self, parameter: inspect.Parameter) -> DataFrame | None:
        table = INPUTS[parameter.name]
        is_streaming = hasattr(self.options, "checkpoint")
        input_dir = self.options.logs if table in LOGS else self.options.tables
        path = getattr(self.options, parameter.name) or (
            input_dir and Extract(self.spark, input_dir).path(table)
        )
        if path:
            return (stream_files if is_streaming else read_files)(
                self.spark, path, table, self.options.input_format
            )
        if parameter.default is None:
            return None
        if is_streaming and table == PURCHASE_MESSAGES and self.settings.kafka_brokers:
            return self.settings.open_topic(self.spark).subscribe()
        if not is_streaming and table in STORED_TABLES:
            return self.settings.open_warehouse(self.spark).read(table)
        raise SettingsError(f"--{parameter.name.replace('_', '-')} is not given")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0 on success and 1 on failure; usage errors exit with code 2."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tradehall").setLevel(logging.INFO)
    settings = Settings.from_environment()
    settings = replace(settings, warehouse=options.warehouse or settings.warehouse)
    try:
        spark = build_session(f"tradehall {options.command}", settings.spark_settings())
        with scratch_scope(spark):
            _Invocation(spark, settings, options).run()
    except (
        InvalidDocumentError,
        MissingTableError,
        SettingsError,
        UnfinishedWriteError,
    ) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0
