"""Command-line interface with one subcommand per job. Each takes explicit input and output directories."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careledger.domain import CLAIM_OUTCOME, DEFAULT_THRESHOLD, MODELS, KnownValues
from careledger.models.classifier import Classifier
from careledger.models.explanations import ranked_inputs
from careledger.models.store import Deployment, ModelStore
from careledger.operators.log_windows import LAST_WEEK, LogWindow
from careledger.operators.outcomes import OUTCOME_COLUMNS
from careledger.operators.spine import build_spine, get_claim_outcomes
from careledger.operators.splits import DEFAULT_SPLIT_MONTHS, SplitFrame, SplitMonths
from careledger.plans import (
    analytics_layer,
    drift,
    feature_store,
    governance,
    loads,
    retraining,
    serving_config,
)
from careledger.plans.baselines import Baseline
from careledger.plans.evaluation import run_evaluation
from careledger.plans.explanation import publish_attributions
from careledger.plans.exploration import run_exploration
from careledger.plans.scoring import (
    LogDetail,
    score_requests,
    publish_validation_results,
)
from careledger.plans.training import train_and_save
from careledger.plans.version_diff import Side, compare_versions
from careledger.plans.version_drift import monitor_active_version, monitor_saved_models
from careledger.queries.listing import all_queries
from careledger.runtime import build_session, new_scratch_path
from careledger.sources.batch_table import BatchTable
from careledger.sources.csv_files import ExtractFormat, read_extract
from careledger.sources.releases import ReleaseStore
from careledger.sources.schemas import PREDICTION_OVERRIDE
from careledger.sources.tables import (
    Records,
    read_known_values,
    read_records,
    read_table,
)
from careledger.streaming import log_monitors
from careledger.streaming.drift_schedule import DriftSchedule
from careledger.streaming.patient_history import track_patient_history
from careledger.streaming.runner import Schedule, read_file_stream
from careledger.streaming.scoring import score_request_stream

EXIT_ALERT = 3
EXIT_NOT_LOGGED = 4
EXIT_NO_EVIDENCE = 5

logger = logging.getLogger(__name__)

_OPTIONS = {
    "data": {"required": True, "help": "folder of <table>.parquet files"},
    "records": {
        "help": "output folder of `load` or `snapshot`, to use instead of the record tables in --data"
    },
    "log": {
        "help": "prediction log written by `score`, to use instead of the one in --data"
    },
    "extract": {
        "required": True,
        "help": "folder with patients.csv, visits.csv and billing.csv",
    },
    "unnumbered": {
        "action": "store_true",
        "help": "the CSV files have no line_no column",
    },
    "crlf": {
        "action": "store_true",
        "help": "lines of the CSV files end with a carriage return and a line feed",
    },
    "single-line": {
        "action": "store_true",
        "help": "no cell holds a line break, so many tasks can share one file",
    },
    "features": {"required": True, "help": "output folder of `features`"},
    "models": {"required": True, "help": "folder of the model store"},
    "model": {
        "nargs": "+",
        "choices": list(MODELS),
        "default": list(MODELS),
        "help": "A: visit risk, B: claims",
    },
    "train-months": {
        "type": int,
        "default": DEFAULT_SPLIT_MONTHS.train,
        "help": "length of the train split",
    },
    "val-months": {
        "type": int,
        "default": DEFAULT_SPLIT_MONTHS.val,
        "help": "length of the validation split",
    },
    "select-on": {
        "choices": ["test", "val"],
        "default": "test",
        "help": "split on which the estimator is chosen",
    },
    "window": {
        "type": LogWindow.parse,
        "default": LAST_WEEK,
        "help": "last-week, last-day, caller:HOST or START..END",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "rejection probability from which to review",
    },
    "fail-on-alert": {
        "action": "store_true",
        "help": f"exit with {EXIT_ALERT} if a reading alerts",
    },
    "logging": {
        "type": LogDetail,
        "choices": list(LogDetail),
        "default": LogDetail.FULL,
        "help": "how much to record",
    },
    "stored-history": {
        "action": "store_true",
        "help": "look omitted history up in the records, by visit_id",
    },
    "versions": {
        "nargs": 2,
        "required": True,
        "metavar": ("OLD", "NEW"),
        "help": "two saved versions, e.g. 1.0.0",
    },
    "new-records": {
        "required": True,
        "help": "output folder of the `retrain` or `snapshot` behind the new version",
    },
    "reason": {"required": True, "help": "why, for the change log"},
    "source": {
        "required": True,
        "help": "folder of incoming Parquet files, or the log written by `score`",
    },
    "interval": {
        "help": "keep running and look for files this often, e.g. '1 minute'; by default, drain and stop"
    },
    "table": {"required": True, "help": "folder of the stored table"},
    "name": {
        "required": True,
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "see `list`",
    },
    "statement": {"required": True, "help": "a SELECT in Spark SQL"},
    "save": {
        "help": "new folder to write the result to as Parquet, instead of printing it"
    },
    "output": {"required": True, "help": "folder for the results"},
}


def _read_records(spark: SparkSession, args: Namespace) -> Records:
    return read_records(
        spark,
        ReleaseStore(spark, args.records).current() if args.records else args.data,
    )


def _build_spine(spark: SparkSession, args: Namespace) -> DataFrame:
    return build_spine(*_read_records(spark, args))


def _read_prediction_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.log:
        return BatchTable(spark, args.log, "prediction_log").read()
    return read_table(spark, args.data, "prediction_log")


def _read_known_values(spark: SparkSession, args: Namespace) -> KnownValues:
    return read_known_values(spark, args.data)


def _get_extract_format(args: Namespace) -> ExtractFormat:
    return ExtractFormat(
        "\r\n" if args.crlf else "\n", not args.unnumbered, not args.single_line
    )


def _read_split_frame(spark: SparkSession, args: Namespace) -> SplitFrame:
    """Read the stored feature frame and apply the latest saved claim model's split settings."""
    split_months = ModelStore(spark, args.models).latest(CLAIM_OUTCOME.key).split_months
    return SplitFrame.of(
        feature_store.read_feature_frame(spark, args.features), split_months
    )


def _read_frame_with_results(spark: SparkSession, args: Namespace) -> SplitFrame:
    return _read_split_frame(spark, args).joined(
        get_claim_outcomes(_read_records(spark, args).billing)
    )


def _baseline(spark: SparkSession, args: Namespace) -> Baseline:
    """Build the drift baseline from the test split. Its profile is cached with the features, once per release."""
    features_df = feature_store.read_feature_frame(spark, args.features)
    release_dir = ReleaseStore(spark, args.features).current()
    return Baseline.from_features(
        features_df, _read_records(spark, args).billing, f"{release_dir}/test_profile"
    )


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Refresh the typed tables from a CSV extract."""
    _show(
        loads.run_typed_load(
            spark, args.extract, args.output, _get_extract_format(args)
        )
    )


def _run_analytics(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV extract and export the reporting views."""
    _show(
        analytics_layer.build_analytics_layer(
            spark, args.extract, args.output, _get_extract_format(args)
        )
    )


def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Merge a CSV extract into a new snapshot of the record tables."""
    loads.extend_snapshot(
        _read_records(spark, args),
        read_extract(spark, args.extract, _get_extract_format(args)),
        args.output,
    )


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Export all profiles and business analyses."""
    _show(
        run_exploration(
            _build_spine(spark, args), _read_known_values(spark, args), args.output
        )
    )


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Build and store the feature frame."""
    feature_store.publish_feature_frame(_build_spine(spark, args), args.output)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train, calibrate and save models from the stored feature frame."""
    split_months = SplitMonths(args.train_months, args.val_months)
    split_frame = SplitFrame.of(
        feature_store.read_feature_frame(spark, args.features), split_months
    )
    for key in args.model:
        saved_model = train_and_save(
            split_frame, MODELS[key], ModelStore(spark, args.models), args.select_on
        ).saved
        print(f"model {key} {saved_model.version}: {saved_model.classifier.estimator}")


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Export metrics, curves, threshold cost-benefit analysis and fairness reports for the saved models."""
    models = [ModelStore(spark, args.models).latest(key).classifier for key in MODELS]
    _show(
        run_evaluation(
            models, _read_frame_with_results(spark, args), args.output
        ).filter("is_chosen")
    )


def _load_claim_model(spark: SparkSession, args: Namespace) -> Classifier:
    return ModelStore(spark, args.models).latest(CLAIM_OUTCOME.key).classifier


def _run_explain(spark: SparkSession, args: Namespace) -> None:
    """Write feature attributions for each test claim's rejection score."""
    _show(
        ranked_inputs(
            publish_attributions(
                _load_claim_model(spark, args),
                _read_split_frame(spark, args),
                args.output,
            )
        )
    )


def _run_shadow(spark: SparkSession, args: Namespace) -> None:
    """Compare the latest saved claim model with last month's served predictions."""
    log_df = _read_prediction_log(spark, args)
    records = _read_records(spark, args)
    _save_or_show(
        retraining.run_shadow(
            _load_claim_model(spark, args), log_df, records, args.output, args.threshold
        ),
        args,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Deploy the latest saved models."""
    store = ModelStore(spark, args.models)
    serving_config.publish_serving_config(
        store,
        lambda: _read_frame_with_results(spark, args),
        _read_known_values(spark, args),
    )
    _show(serving_config.config_summary(spark, store.config()))


def _run_set_threshold(spark: SparkSession, args: Namespace) -> None:
    """Change the review threshold without changing the models."""
    serving_config.set_threshold(ModelStore(spark, args.models), args.threshold)


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate pending requests and store them as valid or invalid, without scoring them."""
    invalid_df = publish_validation_results(
        read_table(spark, args.data, "scoring_requests"),
        _read_known_values(spark, args),
        args.output,
    )
    _show(invalid_df.select("request_id", "errors"))


def _run_score(spark: SparkSession, args: Namespace) -> int:
    """Validate, score and log pending requests."""
    requests_df = read_table(spark, args.data, "scoring_requests")
    deployment = ModelStore(spark, args.models).deployment()
    history = _read_records(spark, args) if args.stored_history else None
    scoring_run = score_requests(
        requests_df, deployment, args.output, history, args.logging
    )
    _save_or_show(scoring_run.answers, args)
    return EXIT_NOT_LOGGED if scoring_run.log_error else 0


def _run_drift(spark: SparkSession, args: Namespace) -> int:
    """Run drift monitoring once and append the results to the drift report."""
    inputs = (
        _read_prediction_log(spark, args),
        _baseline(spark, args),
        _read_known_values(spark, args),
    )
    try:
        report_df = drift.run_drift_job(
            *inputs,
            args.output,
            args.window,
            args.model,
            args.threshold,
            args.fail_on_alert,
        )
    except drift.DriftAlert as alert:
        logger.error("%s", alert)
        return EXIT_ALERT
    _show(report_df.select("model", "run_id", "window_n", "run_status").distinct())
    return 0


def _load_monitoring_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, Deployment]:
    outcomes_df = _build_spine(spark, args).select(*OUTCOME_COLUMNS)
    return (
        args.window.rows(_read_prediction_log(spark, args)),
        outcomes_df,
        ModelStore(spark, args.models).deployment(),
    )


def _run_version_drift(spark: SparkSession, args: Namespace) -> None:
    """Monitor claim requests against the stored baseline of the deployed version."""
    _show(monitor_active_version(*_load_monitoring_inputs(spark, args), args.output))


def _run_mix_drift(spark: SparkSession, args: Namespace) -> None:
    """Monitor each model's predicted class distribution and recall against its test results."""
    _show(monitor_saved_models(*_load_monitoring_inputs(spark, args), args.output))


def _run_review_queue(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the ranked review queue of flagged, undecided claims."""
    overrides_df = read_table(spark, args.data, "prediction_override")
    billing_df = _read_records(spark, args).billing
    _show(
        governance.publish_review_queue(
            _read_prediction_log(spark, args), overrides_df, billing_df, args.output
        ).orderBy("queue_rank")
    )


def _run_compare(spark: SparkSession, args: Namespace) -> None:
    """Export a comparison of two saved versions, each evaluated on the snapshot it was trained from."""
    store = ModelStore(spark, args.models)
    new_records = read_records(spark, ReleaseStore(spark, args.new_records).current())

    def build_side(version: str, records: Records) -> Side:
        split_months = store.load(args.model[0], version).split_months
        _, split_frame = retraining.frame_with_results(
            records, split_months, new_scratch_path(spark, "features")
        )
        return Side(dict.fromkeys(args.model, version), split_frame)

    _show(
        compare_versions(
            store,
            *map(build_side, args.versions, (_read_records(spark, args), new_records)),
            args.output,
        )
    )


def _gate(spark: SparkSession, args: Namespace) -> int:
    """Validate served payloads against the domain rules, and store the IDs of invalid requests."""
    report_df = drift.run_gate(
        _read_prediction_log(spark, args),
        _read_known_values(spark, args),
        args.output,
        args.window,
    )
    _show(report_df)
    return (
        EXIT_ALERT
        if args.fail_on_alert and not report_df.filter("NOT passed").isEmpty()
        else 0
    )


def _run_retrain(spark: SparkSession, args: Namespace) -> int:
    """Retrain the claim model with a CSV extract merged in, and promote it if it passes shadow evaluation."""
    records = _read_records(spark, args)
    log_df = _read_prediction_log(spark, args)
    try:
        retraining.require_evidence(log_df, records)
    except retraining.NoEvidenceError as error:
        logger.error("%s", error)
        return EXIT_NO_EVIDENCE
    store = ModelStore(spark, args.models)
    extract = read_extract(spark, args.extract, _get_extract_format(args))
    _show(retraining.retrain(store, records, extract, log_df, args.output))
    return 0


def _run_rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back to the previously deployed models and threshold."""
    retraining.roll_back(ModelStore(spark, args.models), args.reason)


def _run_override(spark: SparkSession, args: Namespace) -> None:
    """Append manual overrides to their store, and verify the store."""
    store = governance.OverrideStore(spark, args.table)
    print(
        f"{store.append(spark.read.schema(PREDICTION_OVERRIDE).parquet(args.source))} overrides added"
    )
    store.verify()


def _run_prune(spark: SparkSession, args: Namespace) -> None:
    """Apply 24-month retention to a prediction log, and print the folders that are safe to delete."""
    for folder in governance.apply_log_retention(
        BatchTable(spark, args.table, "prediction_log")
    ):
        print(folder)


def _read_stream(
    spark: SparkSession, args: Namespace, table: str = "prediction_log"
) -> DataFrame:
    return read_file_stream(
        spark, args.source, table, output_dir=f"{args.output}/_{args.command}"
    )


def _run_stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Aggregate hourly prediction counts from the log stream."""
    log_monitors.count_hourly_predictions(
        _read_stream(spark, args), args.output, Schedule(args.interval)
    )


def _run_stream_latency(spark: SparkSession, args: Namespace) -> None:
    """Compute hourly latency percentiles and alerts from the log stream."""
    log_monitors.watch_latency(
        _read_stream(spark, args), args.output, Schedule(args.interval)
    )


def _run_stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Stream a deduplicated copy of the log, dropping retried writes."""
    log_monitors.drop_retried_writes(
        _read_stream(spark, args), args.output, Schedule(args.interval)
    )


def _run_stream_gate(spark: SparkSession, args: Namespace) -> None:
    """Compute the hourly payload validation failure rate from the log stream."""
    log_monitors.watch_fail_rate(
        _read_stream(spark, args),
        _read_known_values(spark, args),
        args.output,
        Schedule(args.interval),
    )


def _run_stream_history(spark: SparkSession, args: Namespace) -> None:
    """Update each patient's history as visits arrive."""
    records = _read_records(spark, args)
    visits_df = _read_stream(spark, args, "visits")
    track_patient_history(
        visits_df,
        records.patients,
        records.billing,
        args.output,
        Schedule(args.interval),
    )


def _run_stream_score(spark: SparkSession, args: Namespace) -> None:
    """Validate, score and log requests as they arrive."""
    requests_df = _read_stream(spark, args, "scoring_requests")
    deployment = ModelStore(spark, args.models).deployment()
    score_request_stream(
        requests_df, deployment, args.output, Schedule(args.interval), args.logging
    )


def _run_stream_drift(spark: SparkSession, args: Namespace) -> None:
    """Run the drift monitor for every six hours of arriving log rows."""
    monitor = DriftSchedule(
        _baseline(spark, args),
        _read_prediction_log(spark, args),
        _read_known_values(spark, args),
        args.output,
        args.threshold,
    )
    monitor.run(_read_stream(spark, args), Schedule(args.interval))


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        _show(df)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a data folder."""
    _save_or_show(all_queries()[args.name](spark, args.data), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the record tables, the spine and the reporting views."""
    _save_or_show(
        analytics_layer.run_sql(_read_records(spark, args), args.statement), args
    )


_COMMANDS = {
    "load": (_run_load, "extract unnumbered crlf single-line output"),
    "analytics": (_run_analytics, "extract unnumbered crlf single-line output"),
    "snapshot": (
        _run_snapshot,
        "data records extract unnumbered crlf single-line output",
    ),
    "explore": (_run_explore, "data records output"),
    "features": (_run_features, "data records output"),
    "train": (_run_train, "features models model train-months val-months select-on"),
    "evaluate": (_run_evaluate, "data records features models output"),
    "explain": (_run_explain, "features models output"),
    "shadow": (_run_shadow, "data records log models threshold output save"),
    "publish": (_publish, "data records features models"),
    "set-threshold": (_run_set_threshold, "models threshold"),
    "validate": (_run_validate, "data output"),
    "score": (_run_score, "data records stored-history logging models output save"),
    "review-queue": (_run_review_queue, "data records log output"),
    "drift": (
        _run_drift,
        "data records features log model window threshold fail-on-alert output",
    ),
    "version-drift": (_run_version_drift, "data records log models window output"),
    "mix-drift": (_run_mix_drift, "data records log models window output"),
    "gate": (_gate, "data log window fail-on-alert output"),
    "retrain": (
        _run_retrain,
        "data records log extract unnumbered crlf single-line models output",
    ),
    "compare": (_run_compare, "data records new-records models model versions output"),
    "rollback": (_run_rollback, "models reason"),
    "override": (_run_override, "source table"),
    "prune": (_run_prune, "table"),
    "stream-counts": (_run_stream_counts, "source interval output"),
    "stream-latency": (_run_stream_latency, "source interval output"),
    "stream-dedup": (_run_stream_dedup, "source interval output"),
    "stream-gate": (_run_stream_gate, "source data interval output"),
    "stream-history": (_run_stream_history, "source data records interval output"),
    "stream-score": (_run_stream_score, "source models logging interval output"),
    "stream-drift": (
        _run_stream_drift,
        "source data records features log threshold interval output",
    ),
    "query": (_run_query, "name data save"),
    "sql": (_run_sql, "statement data records save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="careledger", description="Visit and claim analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print every query with its purpose.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    return (
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"careledger {args.command}"),
            args,
        )
        or 0
    )
