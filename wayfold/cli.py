"""Shortest path lengths on directed, weighted edge files."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.errors import LengthOverflowError
from wayfold.jobs import folders, solve
from wayfold.jobs.export import export_sorted_paths
from wayfold.jobs.resume import ResumableSolver
from wayfold.jobs.verify import verify_graph_folder
from wayfold.operators.edges import usable_edges
from wayfold.operators.shortest import STRATEGIES
from wayfold.schema import INTEGER_EDGE_SCHEMA, NAMED_EDGE_SCHEMA
from wayfold.sources import random_graph
from wayfold.sources.edge_csv import read_edges_csv, write_csv, write_paths_csv
from wayfold.sources.graph_folder import audit_edge_files, read_lines
from wayfold.sources.outputs import VERSIONS, resolve_output_path, superseded

_SCHEMAS = {"integers": INTEGER_EDGE_SCHEMA, "names": NAMED_EDGE_SCHEMA, "infer": None}
_OPTIONS = {
    "strategy": {"choices": STRATEGIES},
    "--plain": {
        "action": "store_true",
        "help": "write plain files, not folders of parts",
    },
    "--replace": {
        "action": "store_const",
        "const": VERSIONS,
        "default": False,
        "help": "keep the output as a folder of versions, and publish a new one",
    },
    "--types": {
        "choices": _SCHEMAS,
        "default": "integers",
        "help": "what the vertices and lengths are",
    },
    "--windows-text": {
        "action": "store_true",
        "help": "accept CRLF line ends and byte-order marks",
    },
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failed verification, 2 on rejected input."""
    args = _build_parser().parse_args(argv)
    try:
        return (
            args.run(SparkSession.builder.appName("wayfold").getOrCreate(), args) or 0
        )
    except (ValueError, FileExistsError, LengthOverflowError) as error:
        print(f"wayfold: {error}", file=sys.stderr)
        return 2


def _read_input_edges(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_edges_csv(spark, args.input, _SCHEMAS[args.types])


def _solve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the shortest path length of every reachable pair of an edge CSV."""
    solve.solve_edges(
        _read_input_edges(spark, args),
        args.strategy,
        args.output,
        args.plain,
        args.replace,
    )


def _solve_signed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Solve an edge CSV, allowing negative edge lengths."""
    solve.solve_signed_edges(
        _read_input_edges(spark, args), args.output, args.plain, args.replace
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Solve an edge CSV, resuming from the latest checkpoint if one exists."""
    ResumableSolver(usable_edges(_read_input_edges(spark, args)), args.progress).run(
        args.output
    )


def _solve_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Solve every edge CSV in a folder."""
    folders.solve_graph_folder(
        spark,
        args.strategy,
        args.input,
        args.output,
        args.plain,
        args.replace,
        args.windows_text,
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a space-separated edge list, or a folder of them, to edge CSVs."""
    folders.prepare_edge_lists(
        spark, args.input, args.output, args.plain, args.replace, args.windows_text
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report which files in a folder pass validation."""
    write_csv(
        audit_edge_files(read_lines(spark, args.input, args.windows_text)), args.output
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a distance CSV sorted by pair and print its path."""
    print(export_sorted_paths(_read_input_edges(spark, args), args.folder, args.plain))


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the path of an output's current version, or its obsolete paths with --superseded."""
    for path in (
        superseded(spark, args.output)
        if args.superseded
        else [resolve_output_path(spark, args.output)]
    ):
        print(path)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a random layered multigraph."""
    spec = {name: getattr(args, name) for name in random_graph.DEFAULTS}
    with solve.csv_destination(spark, args.output, args.replace, args.plain) as target:
        write_paths_csv(
            random_graph.random_graph(spark, args.seed, **spec), target, args.plain
        )


def _generate_suite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write random graphs and their expected distances."""
    specs = random_graph.generate_random_specs(spark, args.count, args.seed)
    folders.generate_suite(
        specs, args.seed, args.inputs, args.expected, args.plain, args.replace
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Solve a folder with each strategy and compare with the expected distances."""
    results = verify_graph_folder(
        spark, args.inputs, args.expected, args.report, args.strategies
    )
    n_passed, n_runs = results.agg(F.count_if("passed"), F.count("*")).first()
    print(f"{n_passed} of {n_runs} runs passed")
    return int(n_passed < n_runs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
        return subparser

    write_flags = "--plain", "--replace"
    add_command("solve", _solve, "strategy", "input", "output", "--types", *write_flags)
    add_command(
        "solve-signed", _solve_signed, "input", "output", "--types", *write_flags
    )
    add_command("resume", _resume, "input", "output", "progress", "--types")
    add_command(
        "solve-folder",
        _solve_folder,
        "strategy",
        "input",
        "output",
        "--windows-text",
        *write_flags,
    )
    prepare_parser = add_command(
        "prepare", _prepare, "input", "--windows-text", *write_flags
    )
    prepare_parser.add_argument("output", nargs="?", help="default: <input>.prepared")
    add_command("audit", _audit, "input", "output", "--windows-text")
    add_command("export", _export, "input", "folder", "--types", "--plain")
    add_command("locate", _locate, "output").add_argument(
        "--superseded", action="store_true"
    )

    generate_parser = add_command("generate", _generate, "output", *write_flags)
    for name, value in {**random_graph.DEFAULTS, "seed": 0}.items():
        generate_parser.add_argument(
            f"--{name.replace('_', '-')}", type=type(value), default=value
        )
    suite_parser = add_command(
        "generate-suite", _generate_suite, "inputs", "expected", *write_flags
    )
    suite_parser.add_argument("--count", type=int, default=5)
    suite_parser.add_argument("--seed", type=int, default=0)
    verify_parser = add_command("verify", _verify, "inputs", "expected", "report")
    verify_parser.add_argument(
        "--strategies", nargs="+", choices=STRATEGIES, default=["linear", "doubling"]
    )
    return parser
