"""Run any job from the command line: `python -m tillbook JOB SOURCE [options]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from tillbook import jobs
from tillbook.operators.presentation import with_labels_as_names
from tillbook.session import build_session
from tillbook.sources.origins import FILE_FORMATS, Catalog, Database, Folder, Origin
from tillbook.sources.snapshot import Snapshot
from tillbook.streaming.runner import Pace

# Job parameters supplied by the common CLI options.
_COMMON_PARAMS = ("spark", "source", "file_format")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    origin = _origin(
        options.pop("source"), options.pop("source_kind"), options.pop("jdbc_options")
    )
    output_path = options.pop("save")
    num_rows = options.pop("show")
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))

    try:
        result_df = job(build_session(), origin, **options)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        with_labels_as_names(result_df).show(num_rows, truncate=False)


def _origin(source: str, kind: str, jdbc_options: Path | None) -> Origin:
    if source.startswith("jdbc:"):
        return Database(
            source, json.loads(jdbc_options.read_text()) if jdbc_options else {}
        )
    if kind in FILE_FORMATS:
        return Folder(source, kind, checked=True)
    return Snapshot(source) if kind == "snapshot" else Catalog(source)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source",
        help="a folder of tables, a snapshot, a catalog database or a JDBC URL",
    )
    common.add_argument(
        "--source-kind",
        choices=[*FILE_FORMATS, "snapshot", "catalog"],
        default="parquet",
    )
    common.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    common.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="without --save, print so many rows",
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Point-of-sale collection analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword parameter of the job. Omitted options use the job's defaults."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is Pace:
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--every",
                help="keep running and look for new files this often: '1 minute'",
            )
        elif name not in _COMMON_PARAMS:
            is_list = parameter.annotation == Sequence[int]
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=int if is_list or parameter.annotation is int else str,
                nargs="+" if is_list else None,
                default=argparse.SUPPRESS,
                help=f"default: {getattr(parameter.default, 'value', parameter.default)}",
            )
