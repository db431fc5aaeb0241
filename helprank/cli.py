"""The command line: `helprank <job> --source-dir FOLDER [--root FOLDER] ...`.

Every batch job is a command whose options are the job's own parameters. Where a job takes a run time,
the default is the current hour, so that a scheduler can simply start the same command again.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from helprank.defaults import CURRENT_MODEL, PAGE_SIZE, RUN_TIME
from helprank.functions.stamps import format_timestamp
from helprank.model.settings import COMPACT, FULL_SIZE, TrainingSettings
from helprank.operators.release_log import ReleaseNames
from helprank.plans import (
    archive,
    diagnostics,
    evaluation,
    extract,
    features,
    migration,
    rankings,
    releases,
    retrain,
    serving,
    training,
)
from helprank.plans.datasets import Datasets
from helprank.plans.live_pages import LivePages
from helprank.session import create_session
from helprank.sources.database import Database
from helprank.sources.tables import read_archive_files, read_landing_stream
from helprank.sources.warehouse import NothingPublished, ReleaseRefused, Warehouse
from helprank.streaming.actions import (
    ActionRates,
    HourlyError,
    Retraining,
    SnapshotRefresh,
)
from helprank.streaming.archive import RequestAvailability
from helprank.streaming.calls import PageAnswers, union_call_logs

JOB_MODULES = (
    extract,
    archive,
    features,
    diagnostics,
    training,
    retrain,
    evaluation,
    releases,
    serving,
    rankings,
    migration,
)
PRESETS = {"compact": COMPACT, "full-size": FULL_SIZE}

# Environment variable with a JSON object of JDBC options, to keep `user` and `password` off the command line.
JDBC_OPTIONS_VARIABLE = "HELPRANK_JDBC_OPTIONS"


def land_database(
    spark: SparkSession, url: str, root: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Copy the six tables of the app's database to files, which can then serve as --source-dir."""
    return extract.land_database(spark, _create_database(url), root, run_time)


def extract_database(
    spark: SparkSession, url: str, root: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the app's database and write the three CSV snapshots from it."""
    return extract.extract_database(spark, _create_database(url), root, run_time)


def land_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Gather the CSV snapshots of requests below a folder; give <source-dir>/request_archive.parquet as --output."""
    return read_archive_files(spark, folder)


def train(
    spark: SparkSession,
    root: str,
    snapshot: str,
    run_time: datetime = RUN_TIME,
    settings: TrainingSettings = FULL_SIZE,
) -> str:
    """Train a model on a stored training snapshot and print the saved model's version."""
    version = format_timestamp(run_time)
    training.train_snapshot(Warehouse(spark, root), snapshot, version, settings)
    return version


def deploy_model(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
) -> str:
    """Publish a model from the model_weights table together with fresh profile snapshots."""
    return releases.deploy_model(
        Datasets(spark, source_dir, run_time), Warehouse(spark, root), version
    ).model_version


def import_model(
    spark: SparkSession, weights: DataFrame, root: str, version: str
) -> str:
    """Save a model exported from Keras under a new version, ready to be published."""
    Warehouse(spark, root).models.save(version, migration.imported_model(weights))
    return version


def publish(
    spark: SparkSession, root: str, version: str, users: str, requests: str
) -> str:
    """Publish a stored model and two stored snapshots as the current release; pass earlier ones to roll back."""
    return (
        Warehouse(spark, root)
        .publish(ReleaseNames(version, users, requests))
        .model_version
    )


def model_version(spark: SparkSession, root: str) -> str:
    """Print the version of the current model."""
    return Warehouse(spark, root).current_release().model_version


def user_page(
    spark: SparkSession, root: str, user_id: int, start: int = 0, end: int = PAGE_SIZE
) -> str:
    """Print one page of request ids for a stored user, as JSON."""
    return json.dumps(
        serving.user_page(Warehouse(spark, root).current_release(), user_id, start, end)
    )


def visitor_page(
    spark: SparkSession,
    root: str,
    age: int,
    gender: str,
    district: str,
    start: int = 0,
    end: int = PAGE_SIZE,
) -> str:
    """Print one page of request ids for a visitor, as JSON."""
    return json.dumps(
        serving.visitor_page(
            Warehouse(spark, root).current_release(), age, gender, district, start, end
        )
    )


def remove_taken(spark: SparkSession, root: str, taken: DataFrame) -> DataFrame:
    """Remove the requests in a table of help_request_id from the current release's live pages and refill the pages."""
    pages = _load_live_pages(spark, root)
    pages.remove_taken(taken)
    return pages.read()


def add_posted(spark: SparkSession, root: str, profiles: DataFrame) -> DataFrame:
    """Add new requests from a table of request profiles to the current release's live pages."""
    pages = _load_live_pages(spark, root)
    pages.add_posted(profiles)
    return pages.read()


def stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    root: str,
    source_dir: str | None = None,
    interval: str | None = None,
    once: bool = False,
    settings: TrainingSettings = FULL_SIZE,
) -> DataFrame | None:
    """Run a streaming job over the Parquet files that land in <landing-dir>/<table>.

    The name is action-rates, snapshot-refresh, retraining, hourly-error, request-availability or page-answers.
    With --once, the job stops after processing all available data.
    """
    warehouse = Warehouse(spark, root)

    def read_stream(table: str) -> DataFrame:
        return read_landing_stream(spark, f"{landing_dir}/{table}", table)

    match name:
        case ActionRates.name:
            job = ActionRates(warehouse)
            df = read_stream("user_actions")
        case SnapshotRefresh.name | Retraining.name if source_dir is None:
            raise SystemExit(
                f"helprank: {name} needs --source-dir for the users and requests"
            )
        case SnapshotRefresh.name:
            job = SnapshotRefresh(warehouse, source_dir)
            df = read_stream("user_actions")
        case Retraining.name:
            job = Retraining(warehouse, source_dir, settings=settings)
            df = read_stream("user_actions")
        case HourlyError.name:
            job = HourlyError(warehouse)
            df = read_stream("user_actions")
        case RequestAvailability.name:
            job = RequestAvailability(warehouse)
            df = read_stream("request_archive")
        case PageAnswers.name:
            job = PageAnswers(warehouse)
            df = union_call_logs(
                read_stream("page_calls"), read_stream("new_user_calls")
            )
        case _:
            raise SystemExit(f"helprank: there is no streaming job {name!r}")
    if once:
        return job.drain(df)
    job.start(df, interval).awaitTermination()
    return None


def get_commands() -> dict[str, Callable]:
    """Map command names to the functions above and to every public job function in `JOB_MODULES`."""
    commands = [
        land_database,
        extract_database,
        land_archive,
        train,
        deploy_model,
        import_model,
        publish,
        model_version,
    ]
    commands += [user_page, visitor_page, remove_taken, add_posted, stream]
    for module in JOB_MODULES:
        public_funcs = (
            func
            for name, func in inspect.getmembers(module, inspect.isfunction)
            if name[0] != "_"
        )
        commands += [
            func
            for func in public_funcs
            if func.__module__ == module.__name__ and _is_job(func)
        ]
    return {func.__name__.replace("_", "-"): func for func in commands}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="helprank", description="Recommend help requests with Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, func in get_commands().items():
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=func)
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result here as Parquet instead of a preview",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    func = options.pop("function")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("helprank").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(
        f"helprank {func.__name__}"
    )
    df_params = {
        name
        for name, annotation in func.__annotations__.items()
        if annotation is DataFrame
    }
    options = {
        name: spark.read.parquet(value) if name in df_params else value
        for name, value in options.items()
    }
    try:
        result = func(spark, **options)
    except (
        NothingPublished,
        ReleaseRefused,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"helprank: {error}") from error
    if not isinstance(result, DataFrame):
        print(result)
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    first, *required = (
        param.annotation
        for param in signature.parameters.values()
        if param.default is param.empty
    )
    return (
        first is SparkSession
        and signature.return_annotation is DataFrame
        and _OPTION_TYPES.keys() >= set(required)
    )


def _create_database(url: str) -> Database:
    return Database(url, json.loads(os.environ.get(JDBC_OPTIONS_VARIABLE, "{}")))


def _load_live_pages(spark: SparkSession, root: str) -> LivePages:
    pages = LivePages(Warehouse(spark, root).current_release())
    pages.load()
    return pages


def _preset(name: str) -> TrainingSettings:
    if name not in PRESETS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(PRESETS)}")
    return PRESETS[name]


_OPTION_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    DataFrame: {"type": str, "metavar": "PARQUET"},
    TrainingSettings: {"type": _preset, "metavar": "|".join(PRESETS)},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter of a supported type; other parameters can only be set from Python."""
    if parameter.annotation in _OPTION_TYPES:
        current_hour = datetime.now(UTC).replace(minute=0, second=0, microsecond=0)
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            # Without a root, a job would write its result to a temporary directory that is deleted on exit.
            required=parameter.default is parameter.empty or parameter.name == "root",
            default=(
                current_hour if parameter.default is RUN_TIME else parameter.default
            ),
            **_OPTION_TYPES[parameter.annotation],
        )
