"""Normalise place names from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from placewise.config import DIRECTORY_CONFIG, LISTING_RULES, Directory, ListingRules
from placewise.encoders.base import Encoder
from placewise.encoders.sentence import onnx_encoder, sentence_transformer_encoder
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.jobs.catalog import all_jobs
from placewise.operators.dictionaries import CITIES, NEIGHBOURHOODS
from placewise.plans.corrections import StoredResult
from placewise.plans.runs import load_exported_dictionaries, normalize_table
from placewise.session import build_session
from placewise.sources.dictionary_files import read_dictionary
from placewise.storage.export import write_csv, write_dictionary_json
from placewise.storage.outputs import publish_table
from placewise.storage.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    normalize_parser = subparsers.add_parser(
        "normalize", help="normalise the places of one table"
    )
    normalize_parser.set_defaults(command=_normalize)
    add_arg = normalize_parser.add_argument
    add_arg("input", help="the table's file or folder")
    add_arg(
        "output", help="where to write the result as Parquet, replacing what is there"
    )
    add_arg(
        "--store", required=True, help="the folder that keeps dictionaries and vectors"
    )
    add_arg("--sources", help="the data folder to build absent dictionaries from")
    add_arg(
        "--refresh",
        action="store_true",
        help="build the dictionaries even if they are stored",
    )
    add_arg(
        "--format",
        default="parquet",
        help="parquet, json, json_lines, json_columns or csv",
    )
    add_arg(
        "--schema",
        help="the input's columns, as in 'id long, cidade string'; else inferred",
    )
    add_arg(
        "--read-option",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="an option of the reader, such as 'sep=;' or encoding=windows-1252; may be repeated",
    )
    add_arg(
        "--row-column",
        default=LISTING_RULES.row_column,
        help="a unique key; added if absent",
    )
    add_arg("--city-column", default=LISTING_RULES.city_column)
    add_arg("--neighbourhood-column", default=LISTING_RULES.neighbourhood_column)
    add_arg(
        "--places-only", action="store_true", help="the table has no id or code columns"
    )
    add_arg(
        "--url-template",
        default=DIRECTORY_CONFIG.url_template,
        help="the URL of a directory page",
    )
    add_arg(
        "--state", default=DIRECTORY_CONFIG.state, help="the state to look cities up in"
    )
    add_arg("--csv", help="also export the result, in source order, to this folder")

    review_parser = subparsers.add_parser(
        "apply-reviews", help="write reviewers' verdicts into a result"
    )
    review_parser.set_defaults(command=_apply_reviews)
    review_parser.add_argument("reviews", help="a Parquet table of reviews")
    review_parser.add_argument("output", help="the result of an earlier `normalize`")
    review_parser.add_argument("--row-column", default=LISTING_RULES.row_column)

    repair_parser = subparsers.add_parser(
        "repair-vectors", help="check all stored vectors and mend them"
    )
    repair_parser.set_defaults(command=_repair_vectors)
    repair_parser.add_argument("--store", required=True)

    for subparser in (normalize_parser, repair_parser):
        add_model_arg = subparser.add_mutually_exclusive_group().add_argument
        add_model_arg(
            "--model-dir",
            help="embed by this ONNX sentence model instead of by spelling",
        )
        add_model_arg(
            "--model-name",
            help="embed by this model of the sentence-transformers package",
        )

    import_parser = subparsers.add_parser(
        "import-dictionary", help="put a JSON dictionary into a store"
    )
    import_parser.set_defaults(command=_import_dictionary)
    import_parser.add_argument("kind", choices=[CITIES, NEIGHBOURHOODS])
    import_parser.add_argument(
        "file", help="a JSON object from key to value; it replaces the stored one"
    )
    import_parser.add_argument("--store", required=True)

    for name, handler, help_text in [
        (
            "export-dictionaries",
            _export_dictionaries,
            "write both dictionaries out for editing",
        ),
        (
            "load-dictionaries",
            _load_dictionaries,
            "replace both by their edited export",
        ),
    ]:
        dictionary_parser = subparsers.add_parser(name, help=help_text)
        dictionary_parser.set_defaults(command=handler)
        dictionary_parser.add_argument(
            "folder", help="holds one folder of JSON Lines for each dictionary"
        )
        dictionary_parser.add_argument("--store", required=True)

    run_parser = subparsers.add_parser("run", help="run one of the ready-made jobs")
    run_parser.set_defaults(command=_run)
    add_arg = run_parser.add_argument
    add_arg(
        "job", choices=all_jobs(), metavar="JOB", help="a name from the `jobs` command"
    )
    add_arg("data_dir", help="the folder with the input tables")
    add_arg("--work-dir", help="the folder for the job's store, output and quarantine")
    add_arg("--model-dir", help="an ONNX sentence model, for the job that takes one")
    add_arg(
        "--output", help="write the returned rows here instead of showing the first few"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _normalize(arguments: argparse.Namespace) -> None:
    spark = build_session()
    columns = (
        arguments.row_column,
        arguments.city_column,
        arguments.neighbourhood_column,
    )
    rules = (
        ListingRules.places_only(*columns)
        if arguments.places_only
        else ListingRules(*columns)
    )
    result_df = normalize_table(
        spark,
        arguments.input,
        store_path=arguments.store,
        output_path=arguments.output,
        sources_path=arguments.sources,
        input_format=arguments.format,
        input_schema=StructType.fromDDL(arguments.schema) if arguments.schema else None,
        input_options=dict(arguments.read_option),
        rules=rules,
        directory=Directory(arguments.url_template, arguments.state),
        encoder=_encoder(spark, arguments),
        refresh=arguments.refresh,
    )
    if arguments.csv:
        write_csv(result_df, arguments.csv, rules.row_column)


def _encoder(spark: SparkSession, arguments: argparse.Namespace) -> Encoder:
    if arguments.model_dir:
        return onnx_encoder(spark, arguments.model_dir)
    return (
        sentence_transformer_encoder(arguments.model_name)
        if arguments.model_name
        else TRIGRAM_ENCODER
    )


def _apply_reviews(arguments: argparse.Namespace) -> None:
    spark = build_session()
    stored_result = StoredResult(spark, arguments.output, arguments.row_column)
    stored_result.apply(spark.read.parquet(arguments.reviews))


def _repair_vectors(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store)
    encoder = _encoder(store.spark, arguments)
    for kind in filter(store.has_dictionary, (CITIES, NEIGHBOURHOODS)):
        print(
            f"{kind}: {len(store.repair_vectors(kind, encoder))} damaged files replaced"
        )


def _import_dictionary(arguments: argparse.Namespace) -> None:
    spark = build_session()
    Store(spark, arguments.store).save(
        arguments.kind, read_dictionary(spark, arguments.file)
    )


def _export_dictionaries(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store)
    for kind in (CITIES, NEIGHBOURHOODS):
        write_dictionary_json(
            store.dictionary(kind).read(), f"{arguments.folder}/{kind}"
        )


def _load_dictionaries(arguments: argparse.Namespace) -> None:
    load_exported_dictionaries(
        Store(build_session(), arguments.store), arguments.folder
    )


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    dir_options = {"work_dir": arguments.work_dir, "model_dir": arguments.model_dir}
    job_kwargs = {name: path for name, path in dir_options.items() if path}
    try:
        inspect.signature(job).bind(None, arguments.data_dir, **job_kwargs)
    except TypeError as error:
        raise SystemExit(f"{arguments.job}: {error}") from None
    result_df = job(build_session(arguments.job), arguments.data_dir, **job_kwargs)
    if arguments.output:
        publish_table(result_df, arguments.output)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    print("\n".join(f"{name:36}{summary}" for name, summary in summaries.items()))
