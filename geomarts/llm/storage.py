"""Tables of documents, and intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.session import work_dir

#: Whether Spark removes the shuffle files of a query when it ends, not when the driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def arriving(spark: SparkSession, folder: str, name: str, files_per_batch: int) -> DataFrame:
    """The table ``name`` as a stream of its files."""
    # As a pattern, the name stands for a single file as well as for a folder of files.
    files = f"{folder.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(table(spark, folder, name).schema).option("maxFilesPerTrigger", files_per_batch).parquet(files)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of repeating the work, also after executors are lost.
    So what was shuffled for them is removed as soon as they are written.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "llm", name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
