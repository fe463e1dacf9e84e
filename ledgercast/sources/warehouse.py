"""Warehouse backends that read and load tables in a directory, a database or a Spark catalog."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from ledgercast.columns import quoted
from ledgercast.runtime import resolve_hadoop_path, materialize

# Load modes control how an existing table is handled; each maps to a Spark save mode.
LOAD_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# JDBC URL templates by dialect, used when the settings provide a host instead of a full ``url``.
JDBC_URLS = {
    "postgresql": "jdbc:postgresql://{host}:{port}/{database}",
    "mssql": "jdbc:sqlserver://{host}:{port};databaseName={database}",
    "snowflake": "jdbc:snowflake://{host}:{port}/?db={database}",
}
JDBC_DEFAULTS = {"batchsize": 1000, "fetchsize": 10_000}


class TableExistsError(RuntimeError):
    """Raised when a load in ``fail`` mode targets an existing table, which is left unchanged."""


class Warehouse(ABC):
    """Base class for table storage backends, configured by a settings mapping.

    The optional ``table_names`` setting maps the logical names used by jobs to physical names.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        self.spark = spark
        self._settings = settings
        self._names = settings.get("table_names") or {}

    def read(self, table: str) -> DataFrame:
        """Read a table. Subsequent filters and projections are pushed down to the source."""
        return self._read(self._names.get(table, table))

    def load(self, rows: DataFrame, table: str, mode: str = "replace") -> None:
        """Write ``rows`` to a table, creating it if it does not exist; see ``LOAD_MODES``."""
        if mode not in LOAD_MODES:
            raise ValueError(
                f"Unknown load mode {mode!r}; use one of {', '.join(LOAD_MODES)}"
            )
        try:
            self._write(rows, self._names.get(table, table), mode)
        except AnalysisException as error:
            # Match on the message, as the JDBC source has no stable error condition for this case.
            if mode == "fail" and "already exists" in str(error):
                raise TableExistsError(table) from error
            raise

    def replace_where(self, rows: DataFrame, table: str, condition: Column) -> None:
        """Replace the rows matching ``condition`` with ``rows``, preserving all others.

        The load is idempotent if ``rows`` also match the condition. The table is rewritten only
        if it contains matching rows; otherwise the load is an append.
        """
        self.load(rows.limit(0), table, "append")
        existing_df = self.read(table)
        condition = condition.eqNullSafe(True)
        if existing_df.where(condition).isEmpty():
            self.load(rows, table, "append")
        else:
            self.load(
                self._detached(existing_df.where(~condition).unionByName(rows)), table
            )

    def _detached(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` in a form that can safely overwrite their source table."""
        return materialize(rows)

    @abstractmethod
    def _read(self, table: str) -> DataFrame: ...

    @abstractmethod
    def _write(self, rows: DataFrame, table: str, mode: str) -> None: ...


class FolderWarehouse(Warehouse):
    """Parquet tables in the shared directory ``path``, each at ``<path>/<table>.parquet``.

    A table directory contains only the current rows, so any Parquet reader can use it. An
    overwrite is first written in full to ``<path>/_staging`` and then copied to the target. A
    failure before the copy leaves the old table intact. After a failure during the copy, this class
    reads the staged rows, and the table's next load publishes them first. Concurrent writers to a
    table are not supported.
    """

    def _read(self, table: str) -> DataFrame:
        target_dir, staging_dir = self._folders(table)
        return self.spark.read.parquet(
            staging_dir if self._is_half_copied(table) else target_dir
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        target_dir, staging_dir = self._folders(table)
        if self._is_half_copied(table):
            rows = materialize(rows)
            _overwrite(self.spark.read.parquet(staging_dir), target_dir)
        if not self._exists(target_dir):
            _overwrite(rows, target_dir)
        elif mode == "fail":
            raise TableExistsError(table)
        elif mode == "replace":
            _overwrite(rows, staging_dir)
            _overwrite(
                self.spark.read.schema(rows.schema).parquet(staging_dir), target_dir
            )
        elif dict(rows.dtypes) != (target_dtypes := dict(self._read(table).dtypes)):
            raise ValueError(
                f"Cannot append {rows.dtypes} to {table}, which has {target_dtypes}"
            )
        else:
            rows.select(*map(quoted, target_dtypes)).write.mode("append").parquet(
                target_dir
            )

    def _detached(self, rows: DataFrame) -> DataFrame:
        return rows

    def _is_half_copied(self, table: str) -> bool:
        target_dir, staging_dir = self._folders(table)
        return self._exists(f"{staging_dir}/_SUCCESS") and not self._exists(
            f"{target_dir}/_SUCCESS"
        )

    def _exists(self, path: str) -> bool:
        """Check for content in ``path``, ignoring any ``_temporary`` left by a failed write."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
        return any(entry.getPath().getName() != "_temporary" for entry in entries)

    def _folders(self, table: str) -> tuple[str, str]:
        root_dir = self._settings["path"]
        return f"{root_dir}/{table}.parquet", f"{root_dir}/_staging/{table}.parquet"


class JdbcWarehouse(Warehouse):
    """A database accessed over JDBC; its JDBC driver must be on Spark's classpath.

    The settings are Spark's JDBC options, and ``tables`` adds per-table options. For large tables,
    set ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``; otherwise they
    are read through a single connection.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        super().__init__(spark, settings)
        self._options = {**JDBC_DEFAULTS, **jdbc_options(settings)}
        self._tables = settings.get("tables") or {}

    def _read(self, table: str) -> DataFrame:
        """Read a table, lowercasing all-caps columns as some databases uppercase unquoted names."""
        df = self.spark.read.format("jdbc").options(**self._options_for(table)).load()
        return df.toDF(
            *[name.lower() if name.isupper() else name for name in df.columns]
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        _writer(rows, mode).format("jdbc").options(**self._options_for(table)).save()

    def _options_for(self, table: str) -> dict[str, Any]:
        return {**self._options, "dbtable": table, **self._tables.get(table, {})}


class CatalogWarehouse(Warehouse):
    """Tables in the Spark catalog database named by ``catalog``, using its default table format."""

    def _read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self._settings['catalog']}.{table}")

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        _writer(rows, mode).saveAsTable(f"{self._settings['catalog']}.{table}")


def open_warehouse(spark: SparkSession, settings: Mapping[str, Any]) -> Warehouse:
    """Create the warehouse backend specified by ``settings``.

    The settings hold a directory ``path``, a ``catalog`` database, or a JDBC connection: a ``url``,
    or ``dialect``, ``host``, ``port`` and ``database``, plus extra options such as ``user``.
    """
    if "path" in settings:
        return FolderWarehouse(spark, settings)
    if "catalog" in settings:
        return CatalogWarehouse(spark, settings)
    return JdbcWarehouse(spark, settings)


def jdbc_options(settings: Mapping[str, Any]) -> dict[str, Any]:
    """Build Spark JDBC options from connection settings."""
    url_keys = ("dialect", "host", "port", "database")
    reserved_keys = (*url_keys, "tables", "table_names")
    options = {
        key: value for key, value in settings.items() if key not in reserved_keys
    }
    if "url" in options:
        return options
    if not all(key in settings for key in url_keys):
        raise ValueError(
            f"A warehouse needs a path, a catalog, a url, or {', '.join(url_keys)}"
        )
    dialect = settings["dialect"].partition("+")[0]
    if dialect not in JDBC_URLS:
        raise ValueError(
            f"Unknown dialect {dialect!r}; give the warehouse's JDBC url instead"
        )
    return {"url": JDBC_URLS[dialect].format(**settings), **options}


def _writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    return rows.write.mode(LOAD_MODES[mode])


def _overwrite(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)
