"""Command-line interface: ``python -m affinity COMMAND ...``.

Every job and query is a plain function whose first parameter is the SparkSession. Its remaining parameters become
the command's arguments, and its docstring becomes the help text.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from affinity.catalog import loading as catalog_loading
from affinity.catalog import queries as catalog_queries
from affinity.catalog import rating_model
from affinity.catalog import workflow as catalog_workflow
from affinity.charts import ingest, report
from affinity.charts import queries as chart_queries
from affinity.documents import queries as document_queries
from affinity.follows import loading as follow_loading
from affinity.follows import queries as follow_queries
from affinity.session import build_session
from affinity.sources.tables import write_csv, write_json_lines, write_parquet
from affinity.stays import queries as stay_queries
from affinity.stays import workflow
from affinity.streaming import launch
from affinity.streaming import queries as stream_queries

JOBS: dict[str, Callable] = {
    "load_catalog": catalog_loading.load_catalog,
    "export_catalog": catalog_loading.export_catalog,
    "export_for_exchange": catalog_loading.export_for_exchange,
    "catalog_build_index": catalog_workflow.build_index,
    "catalog_ask": catalog_workflow.ask,
    "catalog_answer_all": catalog_workflow.answer_all,
    "catalog_run_all": catalog_workflow.run_all,
    "predict_ratings": rating_model.predict_ratings,
    "load_follows": follow_loading.load_follow_graph,
    "ingest_charts": ingest.ingest_charts,
    "audit_charts": ingest.audit_charts,
    "write_patient_report": report.write_patient_report,
    "stays_count_items": workflow.count_items,
    "stays_preprocess": workflow.preprocess,
    "stays_train": workflow.train,
    "stays_predict": workflow.predict,
    "stays_run_all": workflow.run_all,
    "run_stream": launch.run_stream,
    "run_scoring_stream": launch.run_scoring_stream,
}
"""Jobs that accept arbitrary file and directory paths."""


def discover_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    catalog_queries,
    document_queries,
    follow_queries,
    chart_queries,
    stay_queries,
    stream_queries,
)
"""Queries over the tables in a data directory."""

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json_lines}


def build_parser(
    functions: Mapping[str, Callable] = JOBS | QUERIES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query. Unknown and abbreviated arguments are rejected."""
    parser = argparse.ArgumentParser(prog="affinity", allow_abbrev=False)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            allow_abbrev=False,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.kind is parameter.POSITIONAL_OR_KEYWORD:
                _add_parameter(subparser, parameter)
            elif parameter.kind is parameter.VAR_KEYWORD:
                subparser.add_argument(
                    "--options",
                    type=json.loads,
                    default={},
                    help='as JSON, such as {"steps": 500}',
                )
        subparser.add_argument(
            "--save-to",
            metavar="DIR",
            help=f"write the result to DIR/{name} instead of showing it",
        )
        subparser.add_argument("--save-as", choices=WRITERS, default="parquet")
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_types = get_args(parameter.annotation) or (parameter.annotation,)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif bool in arg_types:
        subparser.add_argument(flag, action="store_true")
    elif get_origin(parameter.annotation) is Sequence:
        subparser.add_argument(
            flag, nargs="+", default=parameter.default, help="default: %(default)s"
        )
    elif arg_types == (int, type(None)):
        subparser.add_argument(
            flag,
            type=_number_or_all,
            default=parameter.default,
            help="default: %(default)s",
        )
    else:
        subparser.add_argument(
            flag,
            type=arg_types[0],
            default=parameter.default,
            help="default: %(default)s",
        )


def _number_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def main(
    argv: Sequence[str] | None = None,
    functions: Mapping[str, Callable] = JOBS | QUERIES,
) -> None:
    """Run a command and save or display its result."""
    arguments = vars(build_parser(functions).parse_args(argv))
    name = arguments.pop("command")
    output_dir = arguments.pop("save_to")
    writer = WRITERS[arguments.pop("save_as")]
    arguments |= arguments.pop("options", {})
    _output_result(
        functions[name](build_session(), **arguments),
        output_dir and f"{output_dir}/{name}",
        writer,
    )


def _output_result(
    result: Any, output_dir: str | None, writer: Callable[[DataFrame, str], DataFrame]
) -> None:
    if isinstance(result, tuple):
        for name, value in result._asdict().items():
            _output_result(value, output_dir and f"{output_dir}/{name}", writer)
    elif isinstance(result, DataFrame) and output_dir:
        writer(result, output_dir)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)
