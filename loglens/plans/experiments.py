"""Jobs that train, evaluate, save and apply detectors."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from itertools import count
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.concurrency import run_concurrently
from loglens.detector import training
from loglens.detector.examples import Examples, feature_value, make_examples
from loglens.detector.validation import hold_out_and_cross_validate
from loglens.operators import metrics, runs
from loglens.operators.splits import DEFAULT_FOLDS, DEFAULT_SEED, DEFAULT_TEST_SHARE
from loglens.schema import ROW_ID, column, require_columns
from loglens.sources import files
from loglens.sources.csv import write_csv
from loglens.sources.documents import read_run_documents, write_run_documents
from loglens.sources.inputs import is_parquet, read_input
from loglens.sources.parquet import write_parquet
from loglens.sources.scratch import materialize, scratch_scope
from loglens.sources.tables import constant_table

logger = logging.getLogger(__name__)

MODEL_FOLDER = "model"
METRICS_FILE = "metrics.json"
STATUS_FILE = "status.json"
RUN_FILE = "run.json"

_HISTORY_COLUMNS = (
    "run_no int, seed int, input_name string, folds int, label_requested string, "
    "label_used string, status string, n_train bigint, n_test bigint, test_positives bigint, "
    "roc_auc_test double, pr_auc_test double"
)


@dataclass(frozen=True)
class Origin:
    """A training job's input path (None if the data was never saved) and requested label column."""

    input_path: str | None = None
    label_requested: str | None = None

    def described(self, examples: Examples) -> dict:
        """Return lineage metadata: the input path and the requested and actual labels."""
        return {**asdict(self), "label_used": examples.label_source}


@dataclass(frozen=True)
class SeedResult:
    """The result for one seed of a sweep: its metrics on success, or its error on failure."""

    seed: int
    folder: str
    metrics: dict | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        """Return `ok` or `failed`."""
        return "failed" if self.metrics is None else "ok"


def train_and_save(
    examples: Examples,
    output_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    folds: int = DEFAULT_FOLDS,
    origin: Origin = Origin(),
) -> dict:
    """Train and evaluate the baseline detector, and return its metrics.

    Writes `model`, the test set's `roc_curve` and `pr_curve`, and `metrics.json` to `output_dir`.
    """
    spark = examples.rows.sparkSession
    with scratch_scope(spark):
        fit_result, scored_df = hold_out_and_cross_validate(
            examples, test_share, folds, seed
        )
        scores = materialize(
            scored_df.drop(ROW_ID).withColumn("run_id", F.lit(f"seed_{seed}"))
        )
        evaluation, *_ = run_concurrently(
            spark,
            lambda: runs.evaluation_documents(scores).drop("run_id").first(),
            lambda: _save_curves(scores.where(F.col("fold").isNull()), output_dir),
            lambda: training.save_model(
                spark, fit_result.model, files.join(output_dir, MODEL_FOLDER)
            ),
        )

    run_metrics = {
        **origin.described(examples),
        "seed": seed,
        "folds": folds,
        "features_used": list(examples.features),
        **evaluation.asDict(recursive=True),
    }
    files.write_text(
        spark, files.join(output_dir, METRICS_FILE), json.dumps(run_metrics, indent=2)
    )
    logger.info(
        "Seed %d: test ROC area %s, average precision %s; saved in %s",
        seed,
        run_metrics["roc_auc_test"],
        run_metrics["pr_auc_test"],
        output_dir,
    )
    return run_metrics


def _save_curves(scores: DataFrame, output_dir: str) -> None:
    """Write the ROC and precision-recall curves, computing and sorting their points only once."""
    points_df = materialize(metrics.curve_points(scores)).orderBy("point_no").persist()
    try:
        write_csv(
            metrics.roc_curve(points_df, keys=()), files.join(output_dir, "roc_curve")
        )
        write_csv(
            metrics.pr_curve(points_df, keys=()), files.join(output_dir, "pr_curve")
        )
    finally:
        points_df.unpersist()


def run_training(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    label_column: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    folds: int = DEFAULT_FOLDS,
) -> dict:
    """Train and evaluate the detector on a saved feature table; save model, metrics and curves."""
    with scratch_scope(spark):
        examples = make_examples(read_input(spark, input_path), label_column)
        examples = replace(examples, stored=is_parquet(spark, input_path))
        origin = Origin(files.qualify_path(spark, input_path), label_column)
        return train_and_save(examples, output_dir, test_share, seed, folds, origin)


def sweep_seeds(
    examples: Examples,
    output_root: str,
    seeds: Sequence[int] = (DEFAULT_SEED,),
    folds: int = DEFAULT_FOLDS,
    origin: Origin = Origin(),
) -> list[SeedResult]:
    """Run `train_and_save` once per seed in a new run folder, continuing if a seed fails."""
    spark = examples.rows.sparkSession
    started_at = datetime.now(UTC)
    run_dir = _create_run_folder(spark, output_root, started_at)
    run_metadata = {
        "started_at": started_at.isoformat(timespec="microseconds"),
        **origin.described(examples),
        "output_root": files.qualify_path(spark, output_root),
        "seeds": list(dict.fromkeys(seeds)),
        "folds": folds,
    }
    files.write_text_atomically(
        spark, files.join(run_dir, RUN_FILE), json.dumps(run_metadata, indent=2)
    )
    logger.info("Starting a sweep: %s", run_metadata)
    results = []
    for seed in run_metadata["seeds"]:
        seed_dir = files.join(run_dir, f"seed_{seed}")
        try:
            run_metrics = train_and_save(
                examples, seed_dir, seed=seed, folds=folds, origin=origin
            )
            result = SeedResult(seed, seed_dir, run_metrics)
        except Exception as error:
            logger.exception("Seed %d failed; going on with the next", seed)
            result = SeedResult(seed, seed_dir, error=str(error))
        status = {
            "seed": seed,
            "folds": folds,
            "status": result.status,
            "error": result.error,
        }
        status |= origin.described(examples)
        files.write_text(
            spark, files.join(seed_dir, STATUS_FILE), json.dumps(status, indent=2)
        )
        results.append(result)
    return results


def run_seed_sweep(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    seeds: Sequence[int] = (DEFAULT_SEED,),
    folds: int = DEFAULT_FOLDS,
    label_column: str | None = None,
) -> list[SeedResult]:
    """Train on a saved feature table once per seed, writing the results to a new run folder."""
    with scratch_scope(spark):
        examples = make_examples(read_input(spark, input_path), label_column)
        # Each seed's scratch data is deleted when it finishes, so materialize once for all seeds.
        if len(set(seeds)) > 1:
            examples = examples.materialized()
        origin = Origin(files.qualify_path(spark, input_path), label_column)
        return sweep_seeds(examples, output_root, seeds, folds, origin)


def run_history(spark: SparkSession, output_root: str) -> DataFrame:
    """Return one row per seed of each saved sweep, with its input, status and metrics.

    Sweeps are numbered by start time. A seed with no recorded status, because its sweep was
    interrupted or is still running, is reported as `unfinished`.
    """
    if not files.exists(spark, output_root):
        raise FileNotFoundError(f"There are no runs at {output_root}")

    def read_json_or_empty(*path_parts: str) -> dict:
        path = files.join(output_root, *path_parts)
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )

    saved_runs = (
        (name, read_json_or_empty(name, RUN_FILE))
        for name in files.list_names(spark, output_root)
    )
    sweeps = sorted((run["started_at"], name, run) for name, run in saved_runs if run)
    rows = []
    for run_no, (_, name, run) in enumerate(sweeps, start=1):
        input_name = (
            run["input_path"]
            and PurePosixPath(run["input_path"]).name.partition(".")[0]
        )
        for seed in run["seeds"]:
            status = read_json_or_empty(name, f"seed_{seed}", STATUS_FILE).get(
                "status", "unfinished"
            )
            row = dict(
                run, run_no=run_no, seed=seed, input_name=input_name, status=status
            )
            logger.info(
                "Run %d, seed %d on %s: %s", run_no, seed, run["label_used"], status
            )
            if status == "ok":
                row |= read_json_or_empty(name, f"seed_{seed}", METRICS_FILE)
                row["test_positives"] = row["class_balance_test"]["positives"]
            rows.append(row)
    return constant_table(spark, rows, _HISTORY_COLUMNS)


def _create_run_folder(
    spark: SparkSession, output_root: str, started_at: datetime
) -> str:
    timestamp = started_at.strftime("%Y%m%d_%H%M%S")
    candidates = (
        files.join(output_root, f"{timestamp}_{n}" if n else timestamp) for n in count()
    )
    run_dir = next(path for path in candidates if not files.exists(spark, path))
    files.make_folder(spark, run_dir)
    return run_dir


def run_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score a saved feature table with a saved model, and save the scores as Parquet.

    The columns in `keep` are passed through to the output unchanged, which avoids a later join.
    """
    files.require_input_outside_output(spark, input_path, output_path)
    detector = training.as_detector(training.load_model(spark, model_path))
    input_df = require_columns(
        read_input(spark, input_path), [*detector.features, *keep]
    )
    passthrough = F.struct(*map(column, dict.fromkeys([ROW_ID, *keep]))).alias("_kept")
    features_df = input_df.select(
        passthrough, *[feature_value(name).alias(name) for name in detector.features]
    )
    scores = detector.apply(features_df).select("_kept.*", "score", "prediction")
    return write_parquet(scores, output_path)


def run_evaluation(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write one JSON metrics document per run in a score table, then read back and return them."""
    scores = read_input(spark, input_path, number_rows=False)
    require_columns(scores, ["run_id", "fold", "label", "score"])
    metrics_df = runs.evaluation_documents(scores)
    write_run_documents(metrics_df, output_dir)
    return read_run_documents(spark, output_dir, metrics_df.schema)
