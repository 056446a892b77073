"""The results table in a relational database, through Spark's JDBC source.

``append_rows`` appends (the table is created on first write) and ``run_query`` pushes a
whole SQL query into the database so only its result crosses the wire.  For a results
table kept as Parquet instead, ``query_table`` runs the same SQL with Spark SQL.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

#: The project's most-common-postcodes query; ``{table}`` names the results table.
TOP_POSTCODES_QUERY = ("SELECT postcode, COUNT(*) AS frecuencia FROM {table} "
                       "WHERE postcode IS NOT NULL GROUP BY postcode "
                       "ORDER BY frecuencia DESC, postcode LIMIT 10")


def append_rows(rows: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                partitions: int | None = None) -> None:
    """Append rows to ``table`` over JDBC, creating it if absent.

    ``partitions`` caps the number of concurrent connections writing.
    """
    out = rows.coalesce(partitions) if partitions else rows
    out.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def run_query(spark: SparkSession, url: str, query: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` inside the database and return its rows."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**dict(properties or {})).load())


def query_table(spark: SparkSession, table: DataFrame, query: str = TOP_POSTCODES_QUERY) -> DataFrame:
    """Run ``query`` (with ``{table}`` standing for ``table``) with Spark SQL."""
    return spark.sql(query, table=table)
