"""Where jobs keep their state: the shared folder named by spark.checkpoint.dir.

Stored tables, staging data, streaming checkpoints and lineage cuts all live
under that folder, so that they survive the loss of an executor and can be
read by every node. On a local master with no folder configured, a private
temporary folder is used instead; on a cluster the setting is required.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def _strip_scheme_slash(path: str) -> str:
    return path.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The shared work folder: spark.checkpoint.dir, or a local fallback."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return _strip_scheme_slash(root)
    try:
        master = spark.sparkContext.master
        app = spark.sparkContext.applicationId
    except Exception:  # a remote session has no local context
        master, app = "", ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a folder shared by the whole cluster"
        )
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="keyscope-")
    return _LOCAL_FALLBACK[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when nothing else did."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session checkpoints where its server says
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def table_concurrency(spark: SparkSession, wanted: int | None = None) -> int:
    """How many per-table Spark jobs to run at once.

    Each job spreads over the whole cluster, so a few suffice for large
    tables; many small tables need more to keep the cluster busy. Without an
    explicit value: one job per 16 cores of default parallelism, from 4 to 32.
    """
    if wanted:
        return max(1, int(wanted))
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # a remote session has no local context
        return 4
    return max(4, min(32, cores // 16))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, unique across runs and nodes."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/keyscope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame reliably (checkpoint to the shared folder).

    Measured against caching first and against writing a Parquet table, the
    plain eager checkpoint was the quickest for the small per-round results
    it is used on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
