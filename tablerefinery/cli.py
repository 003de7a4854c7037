"""The command line: land sources, build silver from workbooks, or run any job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.errors import FaultyFilesError, RefineryError, SetupError
from tablerefinery.jobs import JOBS
from tablerefinery.plans.gold.from_files import build_gold
from tablerefinery.plans.landing.audit import audit_bronze
from tablerefinery.plans.landing.extraction import land_sources, repair_extractions
from tablerefinery.plans.publish import Mode
from tablerefinery.plans.refresh import refresh_warehouse
from tablerefinery.plans.specs import COLUMN_ROLES, TableSpec
from tablerefinery.plans.workbooks.build import build_silver, log_year_summary
from tablerefinery.plans.workbooks.families import WorkbookFamily
from tablerefinery.plans.workbooks.inspection import run_preflight_checks
from tablerefinery.session import build_session
from tablerefinery.sinks.loose_files import export_members
from tablerefinery.sinks.members import MemberStore
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeFolder, BronzeTables
from tablerefinery.sources.tables import read_table
from tablerefinery.sources.workbooks import HEADER_ROW
from tablerefinery.streaming.landed_files import watch_archives, watch_workbooks
from tablerefinery.streaming.runner import Pace


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _create_bronze(spark: SparkSession, options: argparse.Namespace) -> Bronze:
    if options.manifest:
        return BronzeFolder(spark, options.manifest, options.bronze)
    return BronzeTables(spark, options.bronze)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.format, options.prefix)


def _create_trigger_config(options: argparse.Namespace) -> Pace:
    return Pace(options.files_per_batch, options.interval)


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the manifest with what has landed and with what the warehouse has extracted."""
    return audit_bronze(
        _create_bronze(spark, options),
        _create_warehouse(spark, options) if options.warehouse else None,
    )


def _preflight(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate the landed municipal workbooks without building anything."""
    return run_preflight_checks(_create_bronze(spark, options))


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report what has landed and extract each listed archive once."""
    return land_sources(
        _create_bronze(spark, options), _create_warehouse(spark, options)
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Repair incomplete or stale extractions."""
    return repair_extractions(
        _create_bronze(spark, options), _create_warehouse(spark, options)
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the extracted archive members as regular files."""
    return export_members(
        MemberStore(_create_warehouse(spark, options)).contents(), options.into
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load municipal workbooks, or extract archives, as they land."""
    watch = watch_workbooks if options.kind == "workbooks" else watch_archives
    return watch(
        _create_bronze(spark, options),
        _create_warehouse(spark, options),
        _create_trigger_config(options),
    )


def _silver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the municipal silver table from the listed workbooks."""
    result = build_silver(
        _create_bronze(spark, options),
        _create_warehouse(spark, options),
        mode=options.mode,
    )
    log_year_summary(result.table)
    return result.quality


def _family(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a silver table from any other family of listed workbooks."""
    columns_by_role = {role: tuple(getattr(options, role)) for role in COLUMN_ROLES}
    spec = TableSpec(
        options.table, options.source or f"bronze/{options.pattern}", **columns_by_role
    )
    family = WorkbookFamily(
        options.pattern, spec, options.header_row, options.max_columns
    )
    bronze = _create_bronze(spark, options)
    warehouse = _create_warehouse(spark, options)
    return build_silver(
        bronze, warehouse, family, options.mode, options.skip_faulty
    ).quality


def _gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land every source, load it into silver, and enrich the results with context data."""
    if options.manifest:
        context_files = BronzeFolder(
            spark, options.manifest, options.context or options.bronze
        ).files
    else:
        context_files = read_table(
            spark, options.context or options.bronze, "context_files"
        )
    return build_gold(
        _create_bronze(spark, options), context_files, _create_warehouse(spark, options)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the silver tables from the raw tables, then all downstream reports."""
    return refresh_warehouse(options.tables, _create_warehouse(spark, options))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on the raw tables; `jobs` lists them."""
    job_kwargs = {}
    if options.warehouse:
        job_kwargs["warehouse"] = _create_warehouse(spark, options)
    job_kwargs |= {
        name: value
        for name in ("cutoff", "files", "run_at")
        if (value := getattr(options, name))
    }
    if _create_trigger_config(options) != Pace():
        job_kwargs["pace"] = _create_trigger_config(options)
    job = JOBS[options.job]
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SetupError(
            f"{options.job} takes no {' or '.join(sorted(unsupported_args))}."
        )
    return job(spark, options.tables, **job_kwargs)


def _build_parent_parser(*arg_specs: tuple[str, dict]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for flag, kwargs in arg_specs:
        parser.add_argument(flag, **kwargs)
    return parser


def _build_warehouse_parser(required: bool = True) -> argparse.ArgumentParser:
    return _build_parent_parser(
        (
            "--warehouse",
            {"required": required, "help": "root folder of the stored tables"},
        ),
        ("--format", {"default": "parquet", "help": "format of catalog tables"}),
        ("--prefix", {"default": "", "help": "put in front of database names"}),
    )


def _build_parser() -> argparse.ArgumentParser:
    common = _build_parent_parser(
        ("--master", {"help": "Spark master, if spark-submit does not supply one"}),
        (
            "--output",
            {
                "help": "store the result in this new Parquet folder instead of showing its first rows"
            },
        ),
    )
    bronze = _build_parent_parser(
        (
            "--bronze",
            {"required": True, "help": "folder of landed files, or of the raw tables"},
        ),
        (
            "--manifest",
            {"help": "Parquet, CSV or JSON; needed with a folder of landed files"},
        ),
    )
    trigger = _build_parent_parser(
        (
            "--files-per-batch",
            {
                "type": int,
                "default": Pace.files_per_batch,
                "help": "streams: most files at once",
            },
        ),
        (
            "--interval",
            {
                "help": "streams: keep running and look for files this often, such as '5 minutes'"
            },
        ),
    )
    header_kwargs = {"nargs": "+", "default": [], "metavar": "HEADER"}
    family = _build_parent_parser(
        ("--pattern", {"required": True, "help": "file names, with * for any text"}),
        ("--table", {"required": True, "help": "database.name"}),
        ("--source", {"help": "value of the source audit column"}),
        ("--header-row", {"type": int, "default": HEADER_ROW}),
        (
            "--max-columns",
            {
                "type": int,
                "default": WorkbookFamily.max_columns,
                "help": "most distinct headers",
            },
        ),
        (
            "--skip-faulty",
            {
                "action": "store_true",
                "help": "report missing and unreadable files and go on",
            },
        ),
        *(
            (f"--{role.replace('_', '-')}", header_kwargs | {"required": role == "key"})
            for role in COLUMN_ROLES
        ),
    )
    job = _build_parent_parser(
        ("job", {"choices": JOBS, "metavar": "JOB"}),
        (
            "--cutoff",
            {
                "type": _instant,
                "help": "merges: rows landed from this time on are the delivery",
            },
        ),
        (
            "--files",
            {
                "nargs": "+",
                "metavar": "NAME",
                "help": "withdrawal: the workbooks to take out",
            },
        ),
        (
            "--run-at",
            {"type": _instant, "help": "quality log: the time of the run, if not now"},
        ),
    )
    tables = _build_parent_parser(
        ("--tables", {"required": True, "help": "folder of the raw tables"})
    )
    mode = _build_parent_parser(
        ("--mode", {"type": Mode, "choices": list(Mode), "default": Mode.CATALOG})
    )
    warehouse = _build_warehouse_parser()
    parents_by_handler = {
        _audit: [bronze, _build_warehouse_parser(required=False)],
        _preflight: [bronze],
        _land: [bronze, warehouse],
        _repair: [bronze, warehouse],
        _export: [
            warehouse,
            _build_parent_parser(
                (
                    "--into",
                    {"required": True, "help": "folder that all executors share"},
                )
            ),
        ],
        _watch: [
            _build_parent_parser(("kind", {"choices": ["workbooks", "archives"]})),
            bronze,
            warehouse,
            trigger,
        ],
        _silver: [bronze, warehouse, mode],
        _family: [bronze, warehouse, mode, family],
        _gold: [
            bronze,
            warehouse,
            _build_parent_parser(
                ("--context", {"help": "folder of the directory and index files"})
            ),
        ],
        _refresh: [tables, warehouse],
        _run: [job, tables, _build_warehouse_parser(required=False), trigger],
    }

    parser = argparse.ArgumentParser("tablerefinery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that `run` knows.")
    for handler, parents in parents_by_handler.items():
        name = handler.__name__.lstrip("_")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[*parents, common]
        )
        subparser.set_defaults(action=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = options.action(build_session(options.master), options)
    except RefineryError as error:
        print(f"error: {error}", file=sys.stderr)
        if isinstance(error, FaultyFilesError):
            for name, reason in error.files.orderBy("nome").toLocalIterator():
                print(f"{name}\t{reason}", file=sys.stderr)
        return 1
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return 0
