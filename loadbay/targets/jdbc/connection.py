"""A JDBC connection for DDL and publishing. It is never used to transfer table data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Connection:
    """Connects the same way as Spark's executors, so the same JARs and authentication methods apply."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        timeout_seconds: int = 0,
    ):
        jvm = spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        options = options_class(
            url, "unused", jvm.PythonUtils.toScalaMap(dict(properties))
        )
        spark_dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
        self.java = spark_dialect.createConnectionFactory(options).apply(-1)
        self.metadata = self.java.getMetaData()
        self._timeout_seconds = timeout_seconds

    def __enter__(self) -> Connection:
        return self

    def __exit__(self, *error) -> None:
        self.java.close()

    def execute(self, sql: str, *parameters: str) -> int:
        """Execute a statement and return the number of affected rows."""
        if not parameters:
            # Avoid a prepared statement here: session settings it changes may not outlive it.
            with self._limited(self.java.createStatement()) as statement:
                statement.execute(sql)
                return statement.getLargeUpdateCount()
        with self._limited(self.java.prepareStatement(sql)) as statement:
            for index, value in enumerate(parameters, 1):
                statement.setString(index, value)
            return statement.executeLargeUpdate()

    def select(self, sql: str) -> list[tuple[str | None, ...]]:
        """Run a query and return its values as strings. Intended for small results such as counts or metadata."""
        with self._limited(self.java.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return fetch_rows(
                result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    @contextmanager
    def transaction(self, isolation_code: int | None = None) -> Iterator[None]:
        if isolation_code is not None:
            self.java.setTransactionIsolation(isolation_code)
        self.java.setAutoCommit(False)
        try:
            yield
            self.java.commit()
        except BaseException:
            self.java.rollback()
            raise
        finally:
            self.java.setAutoCommit(True)

    def _limited(self, statement) -> closing:
        statement.setQueryTimeout(self._timeout_seconds)
        return closing(statement)


def fetch_rows(
    result_set, columns: Sequence[str | int]
) -> list[tuple[str | None, ...]]:
    """Read the given columns of a JDBC result set as strings, then close it."""
    with closing(result_set):
        rows = []
        while result_set.next():
            rows.append(tuple(result_set.getString(column) for column in columns))
        return rows


def was_rolled_back(error: Py4JJavaError) -> bool:
    """Return whether the database rolled back the whole transaction, e.g. after a deadlock.

    SQLSTATE 40003 is excluded because it means the outcome is unknown.
    """
    cause = error.java_exception
    sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
    return sql_state is not None and sql_state.startswith("40") and sql_state != "40003"
