"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.session import stage

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stage_and_free(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """:func:`txnwatch.session.stage`, after which the shuffle files of ``df`` are deleted at once.

    Jobs of many large steps would otherwise hold the shuffles of all of them until the driver collects garbage.
    ``batch_rows`` is how many rows pass to Python together, if not as many as the session says; fewer long rows take less memory.
    """
    conf = df.sparkSession.conf
    wanted = {FREE_SHUFFLES: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {name: conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        return stage(df.sparkSession, df, label)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
