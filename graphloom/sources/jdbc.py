"""Relational databases and cloud warehouses through Spark's JDBC and connector sources.

Queries are sent as text and evaluated by the database, so filters, joins and
aggregations in the text never reach Spark. A ``query`` read is one partition;
for large results pass ``partition_column`` with bounds so that Spark issues
``num_partitions`` range queries in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    push_down_predicate: bool = True,
    **options: str,
) -> DataFrame:
    """Run ``query`` inside the database at ``url`` and return its result.

    Connection settings (``user``, ``password``, ``driver``, ...) are passed as
    keyword options. With a partition column the query is wrapped as a
    derived table, because Spark rejects ``query`` together with partitioning.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    reader = reader.option("pushDownPredicate", str(push_down_predicate).lower())
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) partitioned_source")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def read_connector_query(
    spark: SparkSession, source_format: str, query: str, connection: dict[str, str], pushdown: bool = False
) -> DataFrame:
    """Run ``query`` in a warehouse through its Spark connector.

    ``source_format`` names the connector's data source; ``connection`` holds
    its options. The connector's automatic pushdown of Spark operators is off
    by default, so the warehouse evaluates exactly the given text.
    """
    return (
        spark.read.format(source_format)
        .options(**connection)
        .option("autopushdown", "on" if pushdown else "off")
        .option("query", query)
        .load()
    )


def write_jdbc_overwrite(df: DataFrame, url: str, table: str, max_connections: int = 10, **options: str) -> None:
    """Replace database table ``table`` with the rows of ``df``.

    At most ``max_connections`` tasks write at once (Spark coalesces to that
    many partitions). Overwrite drops and recreates the table, so running the
    load again, also after a failure midway, leaves exactly the rows of ``df``.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(max_connections))
        .options(**options)
        .mode("overwrite")
        .save()
    )
