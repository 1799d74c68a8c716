"""Session helpers: the shared working folder and the checks that guard broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Dimension tables (calendar, industry tree, security master, unit list) are
# broadcast only when a count proves them at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting names a distributed folder. When it is unset, as in
    a local session, a fresh local folder is set as the checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    else:
        local = tempfile.mkdtemp(prefix="fundscope-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
        spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound the caller already has (days in a date range,
    rows of the source table); without it the rows are counted. Beyond the bound
    the frame is returned unmarked, so the join falls back to a shuffle join with
    adaptive skew splitting.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("not broadcasting a side of %s+ rows", n)
    return df


def days_between(begin, end) -> int:
    """Number of calendar days in ``[begin, end]``: a bound on any set of distinct dates there."""
    return max((end - begin).days + 1, 0)


def scalar(df: DataFrame, column):
    """First value of a one-row aggregate, used for range defaults such as max(date)."""
    row = df.agg(column.alias("v")).first()
    return None if row is None else row["v"]
