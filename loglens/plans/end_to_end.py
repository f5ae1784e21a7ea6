"""Resumable pipeline from raw CSV files to a trained detector. Restarts skip completed stages."""

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loglens.detector.examples import make_examples
from loglens.functions.labels import proxy_label
from loglens.functions.numbers import null_to_zero
from loglens.operators.cleaning import clean, is_complete
from loglens.operators.features import build_features
from loglens.operators.splits import DEFAULT_SEED
from loglens.plans.experiments import Origin, train_and_save
from loglens.plans.preparation import run_load_files
from loglens.plans.reports import save_activity
from loglens.schema import IP_COLUMN, LOG_COLUMNS, ROW_ID
from loglens.sources import deliveries, files
from loglens.sources.parquet import write_parquet
from loglens.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

FINISHED_FOLDER = "finished"


def run_files_to_detector(
    spark: SparkSession, input_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> dict:
    """Load, clean and summarise raw CSV files, build features and train on the proxy label.

    Each stage writes its output to a subfolder named after it, then a completion marker with its
    counts to `finished`. A restart reuses the counts of completed stages and reruns the others; it
    fails if the input files or the seed have changed. Returns all stage counts and the test AUCs.
    """
    if not files.exists(spark, input_path):
        raise FileNotFoundError(f"There is no input at {input_path}")
    file_listing = json.dumps(sorted(files.list_files(spark, input_path)))
    run_params = {
        "input_path": files.qualify_path(spark, input_path),
        "input_files": hashlib.sha256(file_listing.encode()).hexdigest(),
        "seed": seed,
    }

    def stage_dir(stage: str) -> str:
        return files.join(output_dir, stage)

    def records() -> dict:
        loaded_df = run_load_files(spark, input_path, stage_dir("records"))
        n_complete = F.count_if(is_complete(loaded_df, LOG_COLUMNS))
        counts = loaded_df.agg(
            F.count("*").alias("n_read"), n_complete.alias("n_complete")
        ).first()
        if not counts.n_complete:
            raise ValueError(f"There is no complete log record in {input_path}")
        return counts.asDict()

    def cleaned() -> dict:
        valid_df = deliveries.get_valid_records(
            spark.read.parquet(stage_dir("records"))
        )
        logs = valid_df.select(
            F.struct("file_id", "record_no").alias(ROW_ID), *LOG_COLUMNS
        )
        return {"n_clean": write_parquet(clean(logs), stage_dir("cleaned")).count()}

    def activity() -> dict:
        save_activity(spark.read.parquet(stage_dir("cleaned")), stage_dir("activity"))
        return {}

    def features() -> dict:
        features_df = build_features(spark.read.parquet(stage_dir("cleaned")))
        counts_df = write_parquet(features_df, stage_dir("features")).agg(
            F.count_distinct(IP_COLUMN).alias("n_addresses"),
            null_to_zero(F.sum("events_prev_10min")).alias("sum_prev_10min"),
            null_to_zero(F.sum(proxy_label(F.col("event")))).alias("n_positive"),
        )
        return counts_df.first().asDict()

    def detector() -> dict:
        examples = make_examples(spark.read.parquet(stage_dir("features")))
        source = Origin(run_params["input_path"])
        run_metrics = train_and_save(
            examples, stage_dir("detector"), seed=seed, origin=source
        )
        return {
            key: run_metrics[key]
            for key in ("n_train", "n_test", "roc_auc_test", "pr_auc_test")
        }

    summary = {}
    for stage in (records, cleaned, activity, features, detector):
        summary |= _run_stage_if_needed(spark, output_dir, stage, run_params)
    return summary


def _run_stage_if_needed(
    spark: SparkSession, output_dir: str, stage: Callable[[], dict], given: dict
) -> dict:
    marker_path = files.join(output_dir, FINISHED_FOLDER, f"{stage.__name__}.json")
    if files.exists(spark, marker_path):
        saved_state = json.loads(files.read_text(spark, marker_path))
        changed_params = [
            name for name, value in given.items() if saved_state.get(name) != value
        ]
        if changed_params:
            raise ValueError(
                f"{output_dir} holds a run that differs in {', '.join(changed_params)}"
            )
        logger.info("Stage %s is finished already", stage.__name__)
        return saved_state["counts"]
    with scratch_scope(spark):
        counts = stage()
    files.write_text_atomically(
        spark, marker_path, json.dumps({**given, "counts": counts})
    )
    logger.info("Stage %s finished: %s", stage.__name__, counts)
    return counts
