"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Records are decoded into maps whose keys are then lower-cased; when a
# record spells one key twice (``ID`` and ``id``) the later one must win
# instead of raising.
# Variants likewise have to take an object that repeats a key.
_REQUIRED = {"spark.sql.mapKeyDedupPolicy": "LAST_WIN", "spark.sql.variant.allowDuplicateKeys": "true"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings record decoding depends on."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must persist state (stream progress, published tables, lineage
    cuts) write below it, so it has to be visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no other executors to share with.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="syncweave-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/syncweave/{job}/{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    spark = spark or df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
