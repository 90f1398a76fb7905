"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import JobError
from tillroll.jobs import (
    chain,
    copurchase,
    experiments,
    first_purchase,
    ingest,
    profit,
    reports,
    segments,
    synthesis,
)
from tillroll.plans import get_named_queries
from tillroll.session import build_session
from tillroll.sources.scratch import delete_run_folder
from tillroll.sources.tables import write_table
from tillroll.streaming import orders, requests
from tillroll.streaming.arrivals import StreamConfig

log = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Run a named query over a directory of tables, and write the result if an output path is given."""
    queries = get_named_queries()
    if name not in queries:
        raise JobError(
            f"There is no query {name!r}; the queries are {', '.join(sorted(queries))}."
        )
    result_df = queries[name](spark, data_dir)
    return write_table(result_df, output_path) if output_path else result_df


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "run": chain.run_stages,
    "query": run_query,
    "parse-export": ingest.parse_export,
    "clean": ingest.clean_export,
    "rejected-lines": ingest.list_rejected_lines,
    "merge": ingest.merge_export,
    "reports": reports.all_reports,
    "health-report": reports.health_report,
    "business-report": reports.business_report,
    "feature-report": reports.feature_report,
    "synthesize": synthesis.synthesize,
    "draw-more": synthesis.draw_more,
    "validate-synthetic": synthesis.validate_synthetic,
    "build-lookups": profit.build_lookups,
    "fit-deal-encoding": profit.fit_deal_encoding,
    "encode-deals": profit.encode_deals,
    "train-profit-engine": profit.train_profit_engine,
    "score-deals": profit.score_deals,
    "explain": profit.explain_forecasts,
    "input-effects": profit.input_effects,
    "backtest": profit.backtest_engine,
    "train-copurchase": copurchase.train_copurchase_model,
    "score-pairs": copurchase.score_product_pairs,
    "recommend": copurchase.recommend_for_new_products,
    "cross-sell": copurchase.offer_to_customers,
    "train-customer-encoder": segments.train_customer_encoder,
    "fit-segments": segments.fit_segments,
    "assign-segments": segments.assign_segments,
    "segment-moves": segments.segment_moves,
    "cluster-profiles": segments.cluster_profiles,
    "personas": segments.persona_segments,
    "compare-segmentations": segments.compare_segmentations,
    "predict-segments": first_purchase.predict_segments,
    "predict-lifetime-profit": first_purchase.predict_lifetime_profit,
    "gated-profitability": experiments.gated_profitability_model,
    "profitability-bakeoff": experiments.profitability_bakeoff,
    "profitability-grid": experiments.profitability_grid_search,
    "forecaster-bakeoff": experiments.forecaster_bakeoff,
    "synthetic-gain": experiments.synthetic_training_gain,
    "margin-bakeoff": experiments.margin_model_bakeoff,
    "margin-factors": experiments.profit_driver_model,
    "copurchase-selection": experiments.copurchase_model_selection,
    "permutation-importance": experiments.permutation_importance,
    "stream-exports": orders.upsert_exports,
    "stream-export-files": orders.upsert_export_files,
    "stream-clean": orders.clean_lines,
    "stream-customers": orders.track_customers,
    "stream-months": orders.track_months,
    "stream-deal-features": requests.enrich_deals,
    "stream-deal-scores": requests.score_deals,
    "stream-pair-scores": requests.score_product_pairs,
}


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required parameters as positional arguments and simple optional ones as flags; model configs are skipped."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(default, StreamConfig):
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every-seconds",
                type=int,
                help="keep running, and look for new files this often",
            )
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, int | float):
            parser.add_argument(
                option, type=type(default), default=default, help=f"default: {default}"
            )
        elif default is None:
            parser.add_argument(option)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail order analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    options = dict(vars(args))
    if "files_per_batch" in options:
        options["pace"] = StreamConfig(
            options.pop("files_per_batch"), options.pop("every_seconds")
        )
    return COMMANDS[options.pop("command")](spark, **options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 on ``JobError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    with build_session(f"tillroll {args.command}") as spark:
        try:
            result_df = run_command(spark, args)
            if result_df is not None:
                result_df.show()
        except JobError as error:
            log.error("%s", error)
            return 1
        delete_run_folder(spark)
    return 0
