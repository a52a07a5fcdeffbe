"""Promote a retrained model only if it outperforms the active model on later pitches."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from moundline.models.registry import ModelRegistry, ModelEvaluation
from moundline.models.run_value import (
    DEFAULT_BOOSTING,
    Boosting,
    fit_side_by_side,
    rmse,
    score,
)
from moundline.operators.materialize import materialize
from moundline.pitching.features import FEATURES, get_usable_pitches
from moundline.pitching.pitches import all_not_null
from moundline.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)


def run_champion_challenger(
    pitches: DataFrame,
    run_values: DataFrame,
    output_path: str,
    initial_cutoff: date,
    test_from: date,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Evaluate a challenger against the active model and return the decision record.

    The challenger is trained on all pitches before `test_from` and tested on the rest. It is
    promoted if its RMSE beats both the active model and its own training-mean baseline. An empty
    registry is first seeded with a model trained on pitches before `initial_cutoff`. Each
    `test_from` is decided once, and no decision is made if a training set or the test set is empty.
    """
    spark = pitches.sparkSession
    decision_id = f"challenge-{test_from}"
    registry = ModelRegistry(spark, output_path)
    if registry.has_decided(decision_id):
        return registry.record_of(decision_id)

    game_date = col("game_date")
    incumbent = registry.in_force()
    cutoffs = {"challenger": test_from} | (
        {} if incumbent else {"incumbent": initial_cutoff}
    )
    dataset = materialize(
        get_usable_pitches(pitches, run_values)
        .filter(all_not_null("game_date"))
        .select("pitch_id", "game_date", *FEATURES, "target"),
        test_rows=count_if(game_date >= test_from),
        **{
            f"{role}_rows": count_if(game_date < cutoff)
            for role, cutoff in cutoffs.items()
        },
        **{
            f"{role}_mean": avg(when(game_date < cutoff, col("target")))
            for role, cutoff in cutoffs.items()
        },
    )
    if not all(dataset.figures[f"{role}_rows"] for role in ("test", *cutoffs)):
        return registry.record_of(decision_id)

    models = fit_side_by_side(
        [
            (dataset.frame.filter(game_date < cutoff), boosting)
            for cutoff in cutoffs.values()
        ]
    )
    candidates = {}
    for role, model in zip(cutoffs, models, strict=True):
        train_stats = dataset.figures[f"{role}_rows"], dataset.figures[f"{role}_mean"]
        candidates[role] = ModelEvaluation(role, registry.add(model), *train_stats)
    if incumbent:
        candidates["incumbent"] = incumbent._replace(model_role="incumbent")
    else:
        registry.decide("first", [candidates["incumbent"]._replace(in_force=True)])

    predictions_table = StoredTable(spark, f"{output_path}/predictions/{decision_id}")
    evaluations = _evaluate_models(
        candidates,
        registry,
        dataset.frame.filter(game_date >= test_from),
        predictions_table,
    )
    incumbent_eval = evaluations["incumbent"]
    challenger_eval = evaluations["challenger"]
    promoted = challenger_eval.rmse < min(
        incumbent_eval.rmse, challenger_eval.baseline_rmse
    )
    outcome = [
        incumbent_eval._replace(in_force=not promoted),
        challenger_eval._replace(in_force=promoted),
    ]
    registry.decide(decision_id, outcome)
    logger.info(
        "RMSE %g against %g in force; promoted: %s",
        challenger_eval.rmse,
        incumbent_eval.rmse,
        promoted,
    )
    return registry.record_of(decision_id)


def _evaluate_models(
    candidates: dict[str, ModelEvaluation],
    registry: ModelRegistry,
    test_df: DataFrame,
    table: StoredTable,
) -> dict[str, ModelEvaluation]:
    """Store each saved model's predictions for `test_df` and add test metrics to its evaluation."""
    first_predictions, second_predictions = (
        score(registry.store_of(candidate.model).load(), test_df).select(
            lit(role).alias("model_role"),
            "pitch_id",
            "target",
            "prediction",
            lit(candidate.mean_target).alias("baseline"),
        )
        for role, candidate in candidates.items()
    )
    table.replace(first_predictions.union(second_predictions))
    metrics = (
        table.read().groupBy("model_role").agg(F.count("*"), rmse("baseline"), rmse())
    )
    return {
        role: candidates[role]._replace(
            test_rows=count, baseline_rmse=baseline_rmse, rmse=model_rmse
        )
        for role, count, baseline_rmse, model_rmse in metrics.collect()
    }
