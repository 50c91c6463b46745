"""Writers and readers for cleaned rows, scored rows, reports and logs.

Outputs are written as directories of part files by the executors; nothing
is gathered on the driver. Text dates stay ISO text; CSV keeps edge white
space exactly as the values hold it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session (tests, trials) gets a private folder
    registered as its checkpoint folder; a cluster session must name a shared
    folder, since a machine-local one would not survive the loss of a machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="qualm-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/qualm-runs/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def write_csv(df: DataFrame, path: str, quote_all: bool = False, compression: str | None = None) -> None:
    """Headered CSV, values written as held (edge spaces kept). ``quote_all`` also protects lone carriage returns.

    ``compression`` is a codec's name, such as gzip.
    """
    writer = df.write.option("compression", compression) if compression else df.write
    (
        writer.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_json(df: DataFrame, path: str, single_document: bool = False) -> None:
    """JSON lines; ``single_document`` writes a one-row report as one file."""
    out = df.coalesce(1) if single_document else df
    out.write.mode("overwrite").json(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared folder and read it back.

    Cuts the lineage for results that several later aggregates read: they scan
    the columnar copy (with column pruning) instead of recomputing the plan,
    and a lost executor only costs the tasks of the stage it was in.
    """
    path = new_run_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file exists, asked through the data source API (any file system Spark reads)."""
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
