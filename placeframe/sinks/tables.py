"""Table writers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.session import warehouse_root

# Partition column of tables that are updated part by part, and the table property with their number.
PART = "part"
PARTS_PROPERTY = "placeframe.parts"


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of a qualified ``db.table`` name if missing."""
    if "." in table:
        db = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def write_table(df: DataFrame, table: str, create: bool = True, append: bool = False) -> None:
    """Write ``df`` to a Parquet table below the warehouse folder.

    Create mode replaces the table's rows; append mode adds to it and creates
    it when missing. When both are asked, append wins. A created table's rows
    go to a new folder before the catalog points to it, so a failed write
    leaves the old table in place and folders of earlier tables don't matter.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    if (append or not create) and table_exists(spark, table):
        df.write.mode("append").format("parquet").saveAsTable(table)
        return
    path = f"{warehouse_root(spark)}/{table}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)


def part_of(key: Column, parts: int) -> Column:
    """The part of an updatable table that holds ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def create_parted_table(df: DataFrame, table: str, key: str, parts: int) -> None:
    """Write ``df`` as a table in ``parts`` parts by a hash of ``key``, replacing an earlier one.

    Every part can be rewritten alone (:func:`replace_parts`). Choose ``parts`` so that one holds
    a few GB. Rows of a part are spread over tasks by ``key`` ranges, not gathered in one.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    path = f"{warehouse_root(spark)}/{table}-{uuid.uuid4().hex}"
    rows = df.withColumn(PART, part_of(F.col(key), parts)).repartitionByRange(PART, key)
    rows.sortWithinPartitions(PART, key).write.partitionBy(PART).parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({PART}) "
              f"LOCATION '{path}' TBLPROPERTIES ('{PARTS_PROPERTY}' = '{parts}')")
    spark.catalog.recoverPartitions(table)


def parts_of(spark: SparkSession, table: str) -> int:
    """How many parts an updatable table has."""
    return int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{PARTS_PROPERTY}')").first()["value"])


def replace_parts(df: DataFrame, table: str, touched: list[int]) -> None:
    """Replace the ``touched`` parts of ``table`` by ``df``, which has its columns and :data:`PART`.

    ``df`` must be stored elsewhere. Other parts are not read or written. Repeating the call after
    a failure completes it.
    """
    spark = df.sparkSession
    path = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path))
    filled = {r[0] for r in df.select(PART).distinct().collect()}
    for part in set(touched) - filled:
        df.drop(PART).limit(0).write.mode("overwrite").parquet(f"{path}/{PART}={part}")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def clustered(df: DataFrame, range_cols: list[str], sort_cols: list[str] | None = None,
              partitions: int | None = None, spread_ties: bool = False) -> DataFrame:
    """Lay rows out so each output file covers a narrow range of ``range_cols``,
    sorted inside, so Parquet min/max statistics let a point lookup skip files.

    A range partitioner cannot split rows that share one key value. With
    ``spread_ties`` a row number breaks ties, so a value held by a large share
    of the rows still spreads over several files (each one sorted). Without
    it, callers should end ``range_cols`` with a unique column.
    """
    keys = list(range_cols)
    if spread_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys.append("_tie")
    out = (df.repartitionByRange(partitions, *keys) if partitions
           else df.repartitionByRange(*keys))
    out = out.sortWithinPartitions(*(sort_cols or range_cols))
    return out.drop("_tie") if spread_ties else out


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row to a folder (replacing it)."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               create: bool = True, batch_size: int = 10_000,
               partitions: int | None = None) -> None:
    """Bulk-load into a relational table through JDBC.

    Each task inserts its rows in batches of ``batch_size`` and commits once;
    a failed task's transaction rolls back, so no partial batch remains, and a
    retried create-mode job truncates first. Map columns must already be JSON
    text. ``partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("overwrite" if create else "append")
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties))
