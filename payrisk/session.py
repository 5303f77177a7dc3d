"""Session helpers: where jobs keep their intermediate tables and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for job outputs and lineage cuts.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private folder of its own, so tests can run anywhere.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="payrisk-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/payrisk/{name}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside an input folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def session_like(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session with the settings of ``spark``, which stays as it is, and ``settings`` in place of its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def feature_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells column names apart by case.

    One-hot columns are named after category text exactly as written, and two
    categories may differ only in case (``UGX`` and ``ugx``). The caller's own
    session stays as it is.
    """
    return session_like(spark, {"spark.sql.caseSensitive": "true"})
