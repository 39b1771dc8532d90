"""Relational-database target reached over JDBC with the loader's replace rules.

The loader's five connection settings (user, password, host, port,
database) build a JDBC address *without* the password, which travels as a
connection property.  A replace load:

1. converts and validates every row into a staging Parquet data set in the
   shared work folder, so a bad value fails before the database is touched;
2. inserts the staged rows into a new staging table in batches of
   ``batchsize`` rows, one transaction per partition, over at most
   ``max_connections`` connections; every column is nullable;
3. checks that the staging table holds each ``index`` exactly once (a task
   retried after its commit would show up here) and rewrites it otherwise;
4. drops the old table and renames the staging table in one transaction on
   the driver, so readers see the old table or the new one, never a part.

The database's JDBC driver must be on Spark's class path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import new_work_dir
from tripflow.sinks.tables import nullable


@dataclass(frozen=True)
class JdbcTarget:
    user: str
    password: str
    host: str = "localhost"
    port: int = 5432
    database: str = "ny_taxi"
    url_template: str = "jdbc:postgresql://{host}:{port}/{database}"
    driver: str | None = "org.postgresql.Driver"

    def url(self) -> str:
        return self.url_template.format(host=self.host, port=self.port, database=self.database)

    def properties(self, **extra: str) -> dict[str, str]:
        props = {"user": self.user, "password": self.password}
        if self.driver:
            props["driver"] = self.driver
        props.update({k: str(v) for k, v in extra.items()})
        return props


def read_jdbc_table(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    """A table read back with zone-less timestamps."""
    return spark.read.jdbc(target.url(), table,
                           properties=target.properties(preferTimestampNTZ="true"))


def _execute(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run DDL statements in one transaction over a driver-side JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties().items():
        props.setProperty(k, v)
    if target.driver:
        jvm.java.lang.Class.forName(target.driver)
    conn = jvm.java.sql.DriverManager.getConnection(target.url(), props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def replace_jdbc_table(df: DataFrame, target: JdbcTarget, table: str, batchsize: int = 100_000,
                       max_connections: int | None = None, key: str = "index",
                       attempts: int = 2) -> DataFrame:
    """Replace ``table`` in the database with ``df``; the old table survives a failure."""
    spark = df.sparkSession
    staged_path = new_work_dir(spark, "jdbc-staging") + "/rows"
    nullable(df).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    n = staged.count()
    if max_connections:
        staged = staged.coalesce(max_connections)
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    props = target.properties(batchsize=batchsize, truncate="false")
    for _ in range(attempts):
        staged.write.jdbc(target.url(), staging, mode="overwrite", properties=props)
        check = spark.read.jdbc(
            target.url(), f"(SELECT COUNT(*) AS n, COUNT(DISTINCT \"{key}\") AS d FROM {staging}) q",
            properties=target.properties()).first()
        if check["n"] == n and check["d"] == n:
            break
    else:
        _execute(spark, target, [f"DROP TABLE IF EXISTS {staging}"])
        raise RuntimeError(f"staging table for {table} did not receive each row exactly once")
    _execute(spark, target, [f"DROP TABLE IF EXISTS {table}",
                             f"ALTER TABLE {staging} RENAME TO {table}"])
    return read_jdbc_table(spark, target, table)
