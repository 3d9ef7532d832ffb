"""Run a job on a directory of tables. The default job is 'recommend'."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from shelfrank.jobs import discover_jobs
from shelfrank.session import build_session, temporary_defaults
from shelfrank.sources.formats import ID_COLUMNS, SOURCE_ID_SETTING, TEXT_IDS_SETTING
from shelfrank.sources.scratch import scratch_scope

DEFAULT_JOB = "recommend"

# A job writes its output to the first of these parameters that it accepts. That option is required
# because the CLI deletes its scratch storage on exit.
_OUTPUT_DIR_OPTIONS = ("output_dir", "work_dir", "state_dir", "model_dir", "store_dir")


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each keyword parameter of the job."""
    parameters = inspect.signature(job).parameters
    output_param = next(
        (name for name in _OUTPUT_DIR_OPTIONS if name in parameters), None
    )
    for parameter in list(parameters.values())[2:]:
        annotation = parameter.annotation
        if annotation is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": next(iter(typing.get_args(annotation)), annotation)}
            if typing.get_origin(annotation) is Sequence:
                kwargs["nargs"] = "+"
        if parameter.name == output_param:
            kwargs |= {"required": True, "help": "folder to publish to"}
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--text-ids", nargs="+", choices=ID_COLUMNS, help="ids that are text in CSV"
        )
        subparser.add_argument(
            "--source-id-column", metavar="NAME", help="the id by which tags name books"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_jobs()
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] not in (*jobs, "-h", "--help"):
        argv.insert(0, DEFAULT_JOB)
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    cli_settings = {
        TEXT_IDS_SETTING: ",".join(options.pop("text_ids") or ()),
        SOURCE_ID_SETTING: options.pop("source_id_column"),
    }
    spark = build_session(master)
    settings = {key: value for key, value in cli_settings.items() if value}
    try:
        with temporary_defaults(spark, settings), scratch_scope(spark):
            result_df = jobs[job_name](spark, **options)
            if save_path:
                result_df.write.parquet(save_path)
            else:
                result_df.show(show_rows, truncate=False)
    except (ValueError, FileNotFoundError) as error:
        print(f"shelfrank {job_name}: {error}", file=sys.stderr)
        return 1
    return 0
