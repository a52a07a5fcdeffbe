"""Spark session setup, configuration accessors and shared scratch space."""

import logging
import re
import sys
import tempfile
import uuid
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
HEAVY_GROUP_ROWS_KEY = "spark.moundline.heavyGroupRows"
PACKED_FIT_ROWS_KEY = "spark.moundline.packedFitRows"
TABLE_PARTS_KEY = "spark.moundline.tableParts"

_DEFAULT_HEAVY_GROUP_ROWS = 50_000
_DEFAULT_PACKED_FIT_ROWS = 1_000_000
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "moundline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; resource sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is skewed enough to split across tasks."""
    return int(spark.conf.get(HEAVY_GROUP_ROWS_KEY, str(_DEFAULT_HEAVY_GROUP_ROWS)))


def get_packed_fit_threshold(spark: SparkSession) -> int:
    """Return the training row count above which trees are fitted on packed blocks of rows."""
    return int(spark.conf.get(PACKED_FIT_ROWS_KEY, str(_DEFAULT_PACKED_FIT_ROWS)))


def get_table_partition_count(spark: SparkSession) -> int:
    """Return the partition count for new tables, defaulting to the shuffle partition count."""
    return int(spark.conf.get(TABLE_PARTS_KEY, str(get_shuffle_partitions(spark))))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers to avoid a sort in partitioned writes, unless already configured."""
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, "32")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up the shared directory for `DataFrame.checkpoint` if needed, and return its path.

    On a cluster, `spark.checkpoint.dir` must name a directory accessible to all executors. Only
    local mode, where executors share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moundline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs given no output location."""
    path = f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    logger.info("Storing the output under %s", path)
    return path


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
