"""The end-to-end weekly pipeline: publish the schedule, ingest the games, train the model."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moundline.functions.weeks import Week
from moundline.games.messages import GAME_TOPIC
from moundline.models.dataset import build_model_dataset
from moundline.models.run_value import DEFAULT_BOOSTING, Boosting
from moundline.operators.frames import create_literal_df
from moundline.plans.ingest import IngestReport, ingest_week
from moundline.plans.model_job import ModelReport, train_and_store
from moundline.plans.publish import PublishReport, publish_week
from moundline.sources.inputs import pitches_at, load_responses, run_values_at
from moundline.sources.message_log import open_log
from moundline.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300.0

_SUMMARY_SCHEMA = (
    "execution_date date, window_start date, window_end date, messages_sent bigint, "
    "games_ingested bigint, pitches_read bigint, pitches_rejected bigint, train_rows bigint, "
    "test_rows bigint, rmse double"
)


@dataclass(frozen=True)
class WeeklyRun:
    """Configuration for one weekly run."""

    execution_date: str
    responses_path: str
    pitches_path: str
    run_values_path: str
    log_location: str
    output_path: str
    topic: str = GAME_TOPIC
    retry_delay_seconds: float = RETRY_DELAY_SECONDS
    boosting: Boosting = DEFAULT_BOOSTING


def run_week(spark: SparkSession, config: WeeklyRun) -> DataFrame:
    """Run the three tasks in order and return a single-row summary of their metrics.

    A failed task is retried once before the run fails. Completed tasks are recorded under
    `runs`, so rerunning the same date resumes from the first incomplete task.
    """
    week = Week.before(config.execution_date)
    log = open_log(spark, config.log_location)
    completed_tasks = StoredTable(
        spark, f"{config.output_path}/runs/{config.execution_date}"
    )

    def publish() -> PublishReport:
        responses = load_responses(spark, config.responses_path)
        return publish_week(responses, log, config.topic, config.execution_date)

    def ingest() -> IngestReport:
        return ingest_week(log, config.topic, config.execution_date, config.output_path)

    def train() -> ModelReport:
        pitches = pitches_at(spark, config.pitches_path)
        dataset = build_model_dataset(
            pitches, run_values_at(spark, config.run_values_path)
        )
        return train_and_store(
            dataset, config.execution_date, config.output_path, config.boosting
        )

    publish_metrics, ingest_metrics, train_metrics = (
        _run_or_resume_task(task, spark, completed_tasks, config.retry_delay_seconds)
        for task in (publish, ingest, train)
    )
    dates = (week.execution_date, week.start, week.end)
    summary = (
        *dates,
        publish_metrics["games_sent"],
        ingest_metrics["games"],
        *train_metrics.values(),
    )
    return create_literal_df(spark, [summary], _SUMMARY_SCHEMA)


def _run_or_resume_task(
    task: Callable[[], Any],
    spark: SparkSession,
    completed_tasks: StoredTable,
    retry_delay: float,
) -> dict[str, Any]:
    """Run a task and return its metrics, or return the recorded metrics if it already completed."""
    task_name = task.__name__
    if completed_tasks.has_load(task_name):
        logger.info("Task %s has finished before", task_name)
        return json.loads(
            completed_tasks.read().filter(col("task") == task_name).first()["figures"]
        )
    try:
        report = task()
    except Exception:
        logger.exception(
            "Task %s failed; trying once more in %g seconds", task_name, retry_delay
        )
        time.sleep(retry_delay)
        report = task()
    record = (task_name, json.dumps(asdict(report)))
    completed_tasks.append(
        create_literal_df(spark, [record], "task string, figures string"),
        load=task_name,
    )
    return asdict(report)
