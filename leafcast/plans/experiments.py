"""Neural network forecasting experiments: ensembling and repeated training runs."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from leafcast.domain import BLOTCH_COLUMN, VISIT_KEY, WINTER_WHEAT
from leafcast.functions.aggregates import row_mean
from leafcast.functions.scores import clip_forecast
from leafcast.models.blocks import forecast, scaled_splits
from leafcast.models.evaluation import overall_scores, scores_by_model
from leafcast.models.examples import HOLD_OUT, in_fold
from leafcast.models.networks import Network, huber_loss, pinball_loss, train_networks
from leafcast.operators.frames import create_small_dataframe
from leafcast.plans.samples import held_out_examples
from leafcast.runtime import materialize
from leafcast.sources.output import Output


def neural_ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    n_members: int = 5,
    widths: Sequence[int] = (192, 224),
    epochs: int = 20,
    patience: int = 5,
) -> DataFrame:
    """Forecast with the mean of an ensemble of networks that differ only in random initialization.

    Members are trained with Huber loss and early stopping on 20% of the training samples.
    The mean is clipped to the training target range, and its holdout scores are reported.
    """
    examples = held_out_examples(spark, data_dir, crop, pest)
    member_names = [f"member_{i}" for i in range(n_members)]
    networks = dict.fromkeys(
        member_names, Network(widths, huber_loss(1.0), learning_rate=0.002)
    )
    splits = scaled_splits(examples, HOLD_OUT)
    training_runs = train_networks(examples, splits, networks, epochs, patience)

    forecasts = forecast(
        examples, [run.fitted(clip=False) for run in training_runs], everywhere=True
    )
    member_predictions = [
        F.max(when(col("model_name") == name, col("predicted")))
        for name in member_names
    ]
    target_min, target_max = (
        examples.rows.filter(~in_fold()).agg(F.min("target"), F.max("target")).first()
    )
    result = materialize(
        forecasts.groupBy(*VISIT_KEY, "actual", in_fold().alias("is_test")).agg(
            array(*member_predictions).alias("members"),
            clip_forecast(row_mean(member_predictions), target_min, target_max).alias(
                "predicted"
            ),
        )
    )
    Output(spark, output_dir).report(
        "ensemble_scores", overall_scores(result.filter("is_test"))
    )
    return result


def repeated_network_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    n_runs: int = 10,
    widths: Sequence[int] = (32, 32, 32),
    quantile: float = 0.55,
    epochs: int = 12,
    patience: int = 3,
) -> DataFrame:
    """Train the same network from several random initializations to measure score variability.

    Scores are on the 0-1 scale of the training targets. ``experiment_log.json`` records the
    hyperparameters, per-epoch losses and per-run scores.
    """
    examples = held_out_examples(spark, data_dir, crop, pest)
    network = Network(widths, pinball_loss(quantile))
    networks = {str(run_no): network for run_no in range(1, n_runs + 1)}
    splits = scaled_splits(examples, HOLD_OUT)
    training_runs = train_networks(examples, splits, networks, epochs, patience)

    scores = scores_by_model(
        forecast(examples, [training_run.fitted() for training_run in training_runs])
    )
    runs = {name: {"run_no": int(name), "mae": None, "r2": None} for name in networks}
    for training_run in training_runs:
        runs[training_run.name]["epochs"] = training_run.history
        if metrics := scores.get(training_run.name):
            scaled_mae = metrics["mae"] / float(training_run.split.width[-1])
            runs[training_run.name] |= {"mae": scaled_mae, "r2": metrics["r2"]}
    r2_scores = [run["r2"] for run in runs.values() if run["r2"] is not None]
    mean_r2 = fmean(r2_scores) if r2_scores else None

    training_params = {
        "learning_rate": network.learning_rate,
        "epochs": epochs,
        "patience": patience,
    }
    settings = {"widths": list(widths), "quantile": quantile, **training_params}
    log = {"settings": settings, "runs": list(runs.values()), "mean_r2": mean_r2}
    Output(spark, output_dir).report("experiment_log", log)
    rows = [
        (r["run_no"], examples.size(), r["mae"], r["r2"], mean_r2)
        for r in runs.values()
    ]
    schema = "run_no int, n_samples bigint, mae double, r2 double, mean_r2 double"
    return create_small_dataframe(spark, rows, schema)
