"""Command-line interface: ``python -m shelfwise JOB --option value ...``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans import audience, audits, intake, models, new_users, trials, upkeep
from shelfwise.session import build_session
from shelfwise.sources.store import Store
from shelfwise.streaming import answers, review_feed, review_files

JOBS = (
    intake.convert_review_files,
    intake.load_review_files,
    new_users.build_questionnaire,
    new_users.run_model_recommender,
    new_users.run_neighbor_recommender,
    models.train_model,
    models.compare_held_out,
    models.tune_model,
    models.publish_model_recommendations,
    models.publish_hybrid_recommendations,
    trials.backtest_recommenders,
    trials.refresh_model,
    trials.compare_training_data,
    audience.build_interest_profiles,
    audience.publish_neighbors,
    audience.publish_neighbor_recommendations,
    audience.publish_segments,
    audits.quarantine_reviews,
    audits.audit_key_hashes,
    upkeep.publish_catalog,
    upkeep.update_catalog,
    upkeep.update_ratings,
    upkeep.update_key_index,
    upkeep.update_interest_vectors,
    review_files.follow_review_files,
    review_feed.follow_feed_ratings,
    review_feed.follow_most_rated,
    review_feed.follow_daily_ratings,
    review_feed.follow_interest_profiles,
    answers.follow_questionnaires,
    answers.follow_new_users,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the names of the tables at its output location."""
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfwise {job.__name__}"
    )
    result = job(
        spark,
        **{p.name: _resolve_argument(p, options) for p in _get_job_parameters(job)},
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    snapshot = Store(spark, options["output"]).snapshot()
    tables = ", ".join(sorted(snapshot.tables))
    print(f"{snapshot.location} at commit {snapshot.number}: {tables}")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Run a recommendation job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for name, default in dataclasses.asdict(parameter.default).items():
                    _add_option(subparser, name, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": f"default: {default}"}
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, metavar="LOCATION")
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), **common_kwargs
        )


def _resolve_argument(parameter: inspect.Parameter, options: dict) -> object:
    if dataclasses.is_dataclass(parameter.default):
        overrides = {
            name: options[name] for name in dataclasses.asdict(parameter.default)
        }
        return dataclasses.replace(parameter.default, **overrides)
    return options[parameter.name]
