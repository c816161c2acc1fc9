"""Command-line interface with a subcommand for each job, predefined queries and ad hoc SQL."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import deployment, fhir, models, omop, penalties, streams
from wardlens.queries import all_queries
from wardlens.session import build_session
from wardlens.sources.datasets import CATALOG_PREFIX


def run_query(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """Run a predefined query on a dataset."""
    return all_queries()[name](spark, dataset)


def run_sql(
    spark: SparkSession, dataset: str, statement: str, model_store: str = ""
) -> DataFrame:
    """Run SQL on a dataset's omop_* relations and flat tables, and on a model store."""
    omop.open_omop(spark, dataset)
    if not dataset.startswith(CATALOG_PREFIX):
        fhir.open_flat_tables(spark, dataset)
    if model_store:
        models.open_models(spark, model_store)
    return spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Unset options are omitted, so each job's own defaults apply."""
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Clinical analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> Callable[..., argparse.Action]:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for positional in positionals or ("dataset", "target"):
            subparser.add_argument(positional)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to a new folder"
        )
        return subparser.add_argument

    add_command("flatten", fhir.flatten_messages)
    add_command("quarantine", fhir.quarantine_messages)
    add_command("assign-keys", fhir.assign_keys)
    add_command("load-export", fhir.load_export, "export", "target")
    add_arg = add_command("deploy-omop", deployment.deploy_omop)
    add_arg("--database")
    add_arg("--stop-on-collision", action="store_true")
    add_arg = add_command("refresh-omop", deployment.refresh_omop)
    add_arg("--loads", type=int)
    add_arg("--stop-on-collision", action="store_true")
    add_command("upsert-patients", omop.upsert_patients)
    add_command("map-concepts", omop.map_concepts)
    add_command("audit", omop.audit_integrity)
    add_command("characterize", omop.characterize)
    add_arg = add_command("eras", omop.publish_eras)
    add_arg("--gap-days", type=int)
    add_arg("--database")

    add_arg = add_command("savings", penalties.run_savings_calculator)
    add_arg("--chart-target")
    add_arg("--database")
    add_arg("--rate-steps", type=int)
    add_arg("--revenue-steps", type=int)
    add_arg("--per-hospital", action="store_true")
    add_arg("--dry-run", action="store_true")
    for add_pricing_arg in (
        add_arg,
        add_command("hospital-reports", penalties.report_hospitals),
    ):
        add_pricing_arg(
            "--national-rates", type=json.loads, help='such as {"HF": 0.21}'
        )
        add_pricing_arg("--costs", type=json.loads, help='such as {"HF": 14000}')
    add_command("feed-penalty", penalties.estimate_feed_penalty)(
        "--revenue", type=float
    )
    add_command(
        "surfaces", penalties.publish_hospital_surfaces, "dataset", "target", "database"
    )
    add_arg = add_command("annual-penalties", penalties.publish_annual_penalties)
    add_arg("--year", type=int)
    add_arg("--national-rates", type=json.loads, help='such as {"2024": {"HF": 0.21}}')
    add_command("icd10-penalties", penalties.publish_crosswalk_penalties)("--crosswalk")
    add_command("peer-penalties", penalties.publish_peer_penalties)(
        "--borders", type=float, nargs="+"
    )
    add_arg = add_command("plan-savings", penalties.publish_plan_savings)
    add_arg(
        "--plans", type=json.loads, help='scenario ids by plan, such as {"1": [3, 7]}'
    )

    add_arg = add_command("deploy-models", models.deploy_models)
    add_arg("--as-of", type=date.fromisoformat)
    add_arg("--mortality-as-of", type=date.fromisoformat)
    add_arg = add_command(
        "score", models.score_dataset, "dataset", "target", "model_store"
    )
    add_arg("--as-of", type=date.fromisoformat)
    add_arg = add_command(
        "score-feed", models.score_feed, "dataset", "target", "model_store"
    )
    add_arg("--as-of", type=date.fromisoformat)
    positionals = "dataset", "target", "model_store"
    add_command("projected-alerts", models.publish_projected_alerts, *positionals)(
        "--threshold", type=float
    )
    add_command("validate-model", models.validate_readmission_model)
    add_arg = add_command("worklists", models.publish_worklists)
    add_arg("--size", type=int)
    add_arg("--model-store")

    for name, job, *positionals in (
        ("stream-ingest", streams.ingest_messages),
        ("stream-visit-volume", streams.track_visit_volume),
        ("stream-abnormal-labs", streams.flag_abnormal_labs, "dataset"),
        ("stream-readmissions", streams.track_readmissions),
        ("stream-err", streams.monitor_err, "dataset"),
        ("stream-discharge-risk", streams.score_discharges, "dataset", "model_store"),
    ):
        add_arg = add_command(name, job, "landing", "target", *positionals)
        add_arg("--files-per-batch", type=int)
        add_arg(
            "--interval",
            help='such as "1 minute"; without it the job ends when it is current',
        )

    add_arg = add_command("query", run_query, "dataset")
    add_arg("name", choices=all_queries(), metavar="name", help="one of %(choices)s")
    add_command("sql", run_sql, "dataset", "statement")("--model-store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    job, show_rows, save_path = (
        args.pop(name, None) for name in ("job", "show", "save")
    )
    spark = SparkSession.getActiveSession() or build_session()
    result = job(spark, **args)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=40)
