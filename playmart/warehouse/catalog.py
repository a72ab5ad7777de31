"""Register warehouse tables in the Spark catalog. They are external tables, so dropping one deletes no data."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from playmart.operators.unions import union_all
from playmart.session import run_concurrently
from playmart.storage import StoragePath


class Database:
    """A catalog database, created on first use. Its own ``location`` holds no data."""

    def __init__(self, spark: SparkSession, name: str, location: StoragePath) -> None:
        self._spark = spark
        self._name = name
        self._folder = location
        self._is_created = False

    def create(self) -> None:
        if not self._is_created:
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self._name}` LOCATION {_quote_string_literal(self._folder.uri)}"
            )
            self._is_created = True

    def lists(self, table_name: str) -> bool:
        return self._spark.catalog.tableExists(self._sql_name(table_name))

    def table(self, table_name: str) -> DataFrame:
        return self._spark.table(self._sql_name(table_name))

    def enter(
        self,
        table_name: str,
        location: StoragePath,
        schema: str,
        layout: str,
        rules: Mapping[str, str],
    ) -> None:
        """Register an external table over the Parquet files in ``location``, replacing any existing entry."""
        if self.lists(table_name):
            self._drop(table_name)
        self._create(
            table_name,
            location,
            schema,
            f"{layout} TBLPROPERTIES ({_format_properties(rules)})",
        )
        # A streaming file sink tracks its partitions in its own metadata log.
        if "partition_key" in rules and not (location / "_spark_metadata").exists():
            self._spark.catalog.recoverPartitions(self._sql_name(table_name))

    def enter_view(self, view_name: str, query_template: str, table_name: str) -> None:
        """Create or replace a view from a query template, substituting the table for ``{rows}``."""
        query = query_template.format(rows=self._sql_name(table_name))
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._sql_name(view_name)} AS {query}"
        )

    def insert(self, df: DataFrame, location: StoragePath, layout: str) -> None:
        """Append files to ``location`` through a temporary table, since Spark only writes bucketed data to tables."""
        temp_table = f"loading_{uuid.uuid4().hex}"
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)
        self._create(temp_table, location, schema, layout)
        try:
            df.write.insertInto(self._sql_name(temp_table))
        finally:
            self._spark.sql(f"DROP TABLE {self._sql_name(temp_table)}")

    def sql(self, statement: str, session: SparkSession) -> DataFrame:
        """Run a statement with this as the current database of ``session``."""
        previous_database = session.catalog.currentDatabase()
        session.catalog.setCurrentDatabase(self._name)
        try:
            return session.sql(statement)
        finally:
            session.catalog.setCurrentDatabase(previous_database)

    def describe(self) -> DataFrame:
        """Return one row per table with its catalog metadata and row count."""
        tables = self._spark.sql(f"SHOW TABLES IN `{self._name}`").collect()
        steps = [
            partial(self._describe, table.tableName)
            for table in tables
            if not table.isTemporary
        ]
        return union_all(run_concurrently(self._spark, *steps))

    def _describe(self, table_name: str) -> DataFrame:
        properties = dict(
            self._spark.sql(
                f"SHOW TBLPROPERTIES {self._sql_name(table_name)}"
            ).collect()
        )
        df = self.table(table_name)
        columns = [
            column for column in df.columns if column != properties.get("delivery_day")
        ]
        required_columns = [
            column
            for column in columns
            if column in properties.get("not_null", "").split(",")
        ]
        return df.select(
            lit(table_name).alias("table_name"),
            lit(len(columns)).alias("column_count"),
            lit(len(required_columns)).alias("required_columns"),
            *(
                lit(properties.get(key)).cast("string").alias(key)
                for key in ("primary_key", "dist_key", "sort_key")
            ),
            expr("count(*) AS row_count"),
        )

    def _create(
        self, table_name: str, location: StoragePath, schema: str, clauses: str
    ) -> None:
        self.create()
        self._spark.sql(
            f"CREATE TABLE {self._sql_name(table_name)} ({schema}) USING parquet {clauses}"
            f" LOCATION {_quote_string_literal(location.uri)}"
        )

    def _drop(self, table_name: str) -> None:
        qualified_name = self._sql_name(table_name)
        if self._spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table, so dropping it would delete its data"
            )
        self._spark.sql(f"DROP TABLE {qualified_name}")

    def _sql_name(self, table_name: str) -> str:
        return f"`{self._name}`.`{table_name}`"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_string_literal(key)} = {_quote_string_literal(value)}"
        for key, value in properties.items()
    )


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
