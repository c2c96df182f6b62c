"""Namespaces that expose a folder of stored tables to SQL as ``name.table``."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files
from shelfrank.sources.scratch import new_scratch_folder
from shelfrank.sources.tables import Table


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Namespace:
    """Tables stored in subfolders of ``folder``, each registered in the catalog as a view over its current files."""

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Namespace":
        """Create a uniquely named namespace in the shared scratch folder."""
        return cls(
            spark, f"{prefix}_{uuid4().hex[:12]}", new_scratch_folder(spark, prefix)
        ).open()

    def open(self) -> "Namespace":
        """Create the namespace if it does not exist, and publish the tables already in its folder."""
        location = (
            files.absolute(self.spark, self.folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION '{location}'"
        )
        for name in files.list_names(self.spark, self.folder):
            if self.table(name).exists():
                self.publish(name)
        return self

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified SQL name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualified(name))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def attach(self, name: str, *parquet_paths: str) -> None:
        """Register Parquet files as a view without copying them."""
        scans = (
            f"SELECT * FROM parquet.{_quote_identifier(files.absolute(self.spark, path))}"
            for path in parquet_paths
        )
        self.create_view(name, " UNION ALL ".join(scans))

    def store(self, name: str, df: DataFrame, note: dict | None = None) -> DataFrame:
        """Overwrite a table, point the catalog at its new files, and return the stored data."""
        stored_df = self.table(name).replace(df, note)
        self.publish(name)
        return stored_df

    def publish(self, name: str) -> None:
        """Point the catalog at a table's current files."""
        self.attach(name, *self.table(name).folders())
