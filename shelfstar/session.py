"""Session helpers: where jobs write, run stamps, and table reads.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``;
when the session leaves it unset they fall back to the SQL warehouse folder,
which a cluster also keeps on shared storage.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The daily load runs at 15:13; this is the run after the last redelivery of the
# staged window, used when a caller gives no run stamp.
DEFAULT_RUN_TS = dt.datetime(2024, 7, 6, 15, 13, 0)
DEFAULT_RUN_ID = "2024-07-06"


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: spark.checkpoint.dir, else the warehouse dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable, reusing the session's own setting."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/shelfstar/{purpose}-{uuid.uuid4().hex[:12]}"


def ts_literal(ts: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    text = ts if isinstance(ts, str) else ts.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the operators rely on.

    Adaptive execution re-plans joins from runtime sizes (broadcasting a side
    only once its measured size is under the threshold) and splits skewed
    shuffle partitions; repeated JSON object keys keep their last value.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Run ids name partition folders; keep them text even when they look like dates.
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and read it back.

    Used after wide per-row projections (the object classification): filters
    on the result then start from stored columns instead of being pushed down
    and re-expanded into the projection's expressions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder, so that nothing behind it is worked out again.

    Unlike :func:`materialize` it works the rows out once, and column names must be fit for Parquet.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
