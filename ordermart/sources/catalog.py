"""Access to stored tables by layer and name, for notebooks and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.store import Store, Version

STAGING_LAYER = "staging"
WAREHOUSE_LAYER = "warehouse"
REPORT_LAYER = "report"
LAYERS = (STAGING_LAYER, WAREHOUSE_LAYER, REPORT_LAYER)


class Catalog:
    """A root directory with one store per layer.

    Each layer resolves to its latest published version. Pass a keyword argument named after the
    layer to pin a different one, such as an older version or a rejected build.
    """

    def __init__(self, spark: SparkSession, root: str, **pinned: Version):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._pinned = pinned

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def store(self, layer: str) -> Store:
        return Store(self.spark, self.location(layer))

    def version(self, layer: str) -> Version:
        return self._pinned.get(layer) or self.store(layer).current()

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a table with its stored schema. Raises if the table is unknown."""
        return self.version(layer).read(name)

    def register(self, *layers: str) -> list[str]:
        """Register the layers' tables as temporary views and return their names."""
        view_names = []
        for layer in layers or LAYERS:
            version = self.version(layer)
            for name in version.tables:
                version.read(name).createOrReplaceTempView(name)
                view_names.append(name)
        return view_names

    def sql(self, query: str, *layers: str) -> DataFrame:
        """Run a SQL query against stored tables. The temporary views are dropped on return."""
        view_names = self.register(*layers)
        try:
            return self.spark.sql(query)
        finally:
            for name in view_names:
                self.spark.catalog.dropTempView(name)
