"""Command-line entry point: `python -m snowline COMMAND --input FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from snowline.climate import ARCHIVE_YEARS, Period
from snowline.operators.landing import FAMILY_OF_VARIABLE, FILE_PREFIXES
from snowline.plans.commands import (
    COMMANDS,
    publish_from_raw_files,
    raw_file_commands,
    run_all_commands,
    run_command,
)
from snowline.plans.landing import fetch_cubes
from snowline.runtime import build_session
from snowline.sources.gml import GmlNames
from snowline.sources.schemas import require_no_violations


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snowline",
        description="Turn climate grids into timelines, maps and tables.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    download = subparsers.add_parser(
        "download", help="fetch the yearly cubes that a folder lacks"
    )
    download.add_argument("--output", required=True, help="the landing folder")
    download.add_argument("--variable", choices=FAMILY_OF_VARIABLE)
    download.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=(ARCHIVE_YEARS.first, date.today().year - 1),
    )
    for family in FILE_PREFIXES:
        download.add_argument(
            f"--{family}-url", required=True, help="address with {year} for the year"
        )

    for name in (*COMMANDS, "all", "publish"):
        subparser = subparsers.add_parser(name)
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables or raw files"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder that the commands share"
        )
    subparsers.choices["all"].add_argument(
        "--start-at", choices=COMMANDS, default=next(iter(COMMANDS))
    )

    publish = subparsers.choices["publish"]
    publish.description = "Publish everything from NetCDF cubes and GML pages, without redoing finished cubes."
    step_group = publish.add_mutually_exclusive_group()
    step_group.add_argument(
        "--start-at", choices=raw_file_commands(), default=next(iter(COMMANDS))
    )
    step_group.add_argument("--only", choices=raw_file_commands())
    for name, default in asdict(GmlNames()).items():
        publish.add_argument(
            f"--gml-{name.replace('_', '-')}", default=default, metavar=default
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if args.command == "download":
        urls = {family: getattr(args, f"{family}_url") for family in FILE_PREFIXES}
        downloads_df = fetch_cubes(
            spark, args.output, urls, years=Period(*args.years), variable=args.variable
        )
        require_no_violations(
            downloads_df.filter("error IS NOT NULL"), "Could not fetch {url}: {error}"
        )
    elif args.command == "publish":
        gml_names = GmlNames(
            **{name: getattr(args, f"gml_{name}") for name in asdict(GmlNames())}
        )
        step_options = {"only": args.only, "start_at": args.start_at}
        publish_from_raw_files(
            spark, args.input, args.output, names=gml_names, **step_options
        )
    elif args.command == "all":
        run_all_commands(spark, args.input, args.output, start_at=args.start_at)
    else:
        run_command(spark, args.command, args.input, args.output)


if __name__ == "__main__":
    main()
