"""Command-line interface, run with ``python -m wattledger`` or spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import DataQualityError, InputError
from wattledger.ingest import energy, monthly_run, scores, statement, usage
from wattledger.plans.aliases.rules import AliasRules
from wattledger.registry import QUERIES
from wattledger.session import build_session
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import read_csv
from wattledger.sources.warehouse import SCHEMAS
from wattledger.streaming.score_files import ingest_new_uploads

logger = logging.getLogger("wattledger")

Arguments = argparse.Namespace
Job = Callable[[ResultStore, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 1 for invalid input and 0 otherwise, even if the data is stale."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result_df = args.job(ResultStore(spark or build_session(), args.output), args)
    except (InputError, DataQualityError) as error:
        logger.error("%s", error)
        return 1
    result_df.show(truncate=60)
    return 0


def _run(store: ResultStore, args: Arguments) -> DataFrame:
    """Run the full monthly pipeline, from CSV files to enriched usage."""
    inputs = (
        args.energy,
        args.usage,
        args.scores,
        args.month,
        _load_alias_rules(store.spark, args),
    )
    return monthly_run.run_month(
        store, *inputs, args.as_of, args.date_format or (), args.own_urls
    )


def _statement(store: ResultStore, args: Arguments) -> DataFrame:
    """Report each site's monthly model energy and emissions alongside its metered totals."""
    inputs = (
        args.energy,
        args.usage,
        args.scores,
        args.month,
        _load_alias_rules(store.spark, args),
    )
    return statement.write_statement(store, *inputs)


def _check_dates(store: ResultStore, args: Arguments) -> DataFrame:
    """Check each usage export for unparseable dates and stale data."""
    formats = args.date_format or usage.EXPORT_DATE_FORMATS
    report_df = usage.check_export_dates(
        store.spark, args.root, formats=formats, as_of=args.as_of
    )
    return store.save("export_dates", report_df)


def _profile(store: ResultStore, args: Arguments) -> DataFrame:
    """Report a CSV file's columns and shape."""
    return energy.profile_file(store, args.file)


def _load_energy(store: ResultStore, args: Arguments) -> DataFrame:
    """Load the energy file into a typed table."""
    return energy.load_energy_file(store, args.file)


def _load_usage(store: ResultStore, args: Arguments) -> DataFrame:
    """Append usage exports that have not been loaded yet."""
    return usage.load_new_exports(store, args.root)


def _load_catalogue(store: ResultStore, args: Arguments) -> DataFrame:
    """Union one month's benchmark files into a catalogue."""
    return scores.load_catalogue(
        store, args.scores, args.month, args.strict, args.all_columns
    )


def _archive_scores(store: ResultStore, args: Arguments) -> DataFrame:
    """Archive all columns of the benchmark files in one typed table."""
    return scores.archive_scores(store, args.scores, args.month)


def _load_scores(store: ResultStore, args: Arguments) -> DataFrame:
    """Load or reload months of the benchmark history."""
    return scores.load_history(store, args.scores, args.month)


def _watch_scores(store: ResultStore, args: Arguments) -> DataFrame:
    """Ingest the benchmark files uploaded since the last run."""
    return ingest_new_uploads(store, args.scores)


def _query(store: ResultStore, args: Arguments) -> DataFrame:
    """Run a named query on a warehouse and store its result."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    cli_options = {"snapshot": args.snapshot, "as_of": args.as_of, "redo": args.redo}
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(options.keys() - query_params.keys()):
        raise InputError(f"{args.name} takes no {' or '.join(unsupported)}")
    if "as_of" in query_params:
        options["as_of"] = args.as_of
    if "output_dir" in query_params:
        options["output_dir"] = f"{store.path}/{args.name}_tables"
    return store.save(args.name, query(store.spark, args.warehouse, **options))


def _load_alias_rules(spark: SparkSession, args: Arguments) -> AliasRules | None:
    return args.rules and AliasRules(
        read_csv(spark, args.rules, SCHEMAS["alias_rules"])
    )


def _parse_month_or_undated(text: str) -> date | None:
    return None if text == "undated" else _parse_month(text)


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Link AI usage to energy."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        subparser.set_defaults(job=job)
        return subparser

    as_of_kwargs = {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: today",
    }
    month_kwargs = {"type": _parse_month, "metavar": "YYYY-MM"}
    scores_root_kwargs = {
        "required": True,
        "help": "the folder that holds the snapshot folders",
    }
    usage_root_kwargs = {
        "required": True,
        "help": "the folder that holds the folder 'usage'",
    }
    date_format_kwargs = {
        "action": "append",
        "help": "such as dd/MM/yyyy, beside ISO; may be repeated",
    }

    def add_raw_file_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument("--energy", required=True, help="the energy CSV file")
        subparser.add_argument("--usage", required=True, help="the usage CSV file")
        subparser.add_argument("--scores", **scores_root_kwargs)
        subparser.add_argument(
            "--month", required=True, help="the snapshot to link to", **month_kwargs
        )
        subparser.add_argument(
            "--rules", help="a CSV file of model,task,hf_url; default: built-in rules"
        )
        return subparser

    subparser = add_raw_file_command("run", _run)
    subparser.add_argument("--as-of", **as_of_kwargs)
    subparser.add_argument("--date-format", **date_format_kwargs)
    subparser.add_argument(
        "--own-urls", action="store_true", help="link rows by their own HF_URL too"
    )

    add_raw_file_command("statement", _statement)

    subparser = add_command("check-dates", _check_dates)
    subparser.add_argument("--root", **usage_root_kwargs)
    subparser.add_argument("--date-format", **date_format_kwargs)
    subparser.add_argument("--as-of", **as_of_kwargs)

    subparser = add_command("profile", _profile)
    subparser.add_argument("file")

    subparser = add_command("load-energy", _load_energy)
    subparser.add_argument("file")

    subparser = add_command("load-usage", _load_usage)
    subparser.add_argument("--root", **usage_root_kwargs)

    subparser = add_command("load-catalogue", _load_catalogue)
    subparser.add_argument("--scores", **scores_root_kwargs)
    subparser.add_argument("--month", required=True, **month_kwargs)
    subparser.add_argument(
        "--strict", action="store_true", help="stop instead of quarantining"
    )
    subparser.add_argument(
        "--all-columns", action="store_true", help="keep undeclared columns too"
    )

    subparser = add_command("archive-scores", _archive_scores)
    subparser.add_argument("--scores", **scores_root_kwargs)
    subparser.add_argument(
        "--month", action="append", help="may be repeated; default: all", **month_kwargs
    )

    subparser = add_command("load-scores", _load_scores)
    subparser.add_argument("--scores", **scores_root_kwargs)
    subparser.add_argument(
        "--month", action="append", help="may be repeated; default: all", **month_kwargs
    )

    subparser = add_command("watch-scores", _watch_scores)
    subparser.add_argument("--scores", **scores_root_kwargs)

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    subparser.add_argument(
        "--warehouse", required=True, help="the folder of Parquet tables"
    )
    subparser.add_argument(
        "--snapshot", help="the benchmark edition to use", **month_kwargs
    )
    subparser.add_argument(
        "--redo",
        action="append",
        type=_parse_month_or_undated,
        help="backfill YYYY-MM or 'undated' anew",
    )
    subparser.add_argument("--as-of", **as_of_kwargs)

    subparsers.add_parser("list", help="List the named queries.")
    return parser
