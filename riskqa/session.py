"""Session settings and the shared output folder.

Jobs that write (datasets, quarantine tables, run records, metric text) write
under the cluster's shared folder, which the session names in
``spark.checkpoint.dir``. Each job call takes a fresh sub-folder, so a run never
touches files it did not make.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(app: str = "riskqa", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and development, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as the session names it in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return value.rstrip("/")


def job_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one call of ``job``: under ``out_dir`` if given, else the shared folder."""
    root = (out_dir or f"{shared_dir(spark)}/riskqa").rstrip("/")
    return f"{root}/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The same folder for every call with one ``out_dir``, so that streams resume and later jobs find results; else a fresh one."""
    return f"{out_dir.rstrip('/')}/{job}" if out_dir else job_output_dir(spark, job)


def saved_rows(df, job: str):
    """The rows of a derived table, saved as Parquet in the shared folder and read back.

    For large tables that several passes read in part: each pass loads only the columns it needs.
    """
    path = job_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut a derived table's lineage with a reliable checkpoint in the shared folder.

    Used where one derived table feeds several passes (cut points, quantiles,
    the final plan), so each pass reads the saved rows instead of recomputing
    the whole chain, and a lost executor costs only its own partitions.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
