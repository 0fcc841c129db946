"""The warehouse: a root folder with one folder per namespace."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stubmill.files import HadoopFileSystem
from stubmill.session import new_scratch_path
from stubmill.warehouse.table import Table, TableSpec

# Internal job state is stored here; this namespace is not published.
STATE_NAMESPACE = "_state"


class Warehouse:
    """A collection of tables under ``root``, which defaults to a new path in the cluster's shared folder.

    A namespace is created implicitly with its first table. If ``catalog`` is set, every published table
    is also registered in the Spark catalog as ``namespace.name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        catalog: bool = False,
        prefix: str = "",
    ):
        location = str(root) if root else new_scratch_path(spark, "warehouse")
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.root = self.files.absolute(location)
        self.catalog = catalog
        self.prefix = prefix
        self._tables: dict[tuple[str, str], Table] = {}

    def for_pull_request(self, pr_number: int) -> Warehouse:
        """Return a warehouse with the same root that uses the pull request's isolated CI namespaces."""
        return Warehouse(
            self.spark,
            self.root,
            catalog=self.catalog,
            prefix=f"ci_pr_{int(pr_number)}_",
        )

    def namespace(self, name: str) -> str:
        return self.prefix + name.strip()

    def table(self, spec: TableSpec | str) -> Table:
        """Return the table for a spec or a qualified ``namespace.name``."""
        if isinstance(spec, str):
            spec = TableSpec(*spec.split("."))
        in_catalog = self.catalog and spec.namespace != STATE_NAMESPACE
        resolved_spec = replace(spec, namespace=self.namespace(spec.namespace))
        # Reuse tables: each caches its latest version, so a long-running stream need not list versions again.
        cache_key = (spec.namespace, spec.name)
        table = self._tables.get(cache_key)
        if table is None or table.spec != resolved_spec:
            table = self._tables[cache_key] = Table(
                self.spark, self.files, self.root, resolved_spec, in_catalog
            )
        return table

    def read(self, spec: TableSpec | str) -> DataFrame:
        return self.table(spec).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the published data."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def state_path(self, name: str) -> str:
        """Return the path for non-table job state, such as a checkpoint or a trained model."""
        return f"{self.root}/{self.namespace(STATE_NAMESPACE)}/{name}"

    def namespaces(self) -> list[str]:
        """List the namespaces with a published table, which excludes those of closed pull requests."""
        return sorted(
            {table.spec.namespace.removeprefix(self.prefix) for table in self.tables()}
        )

    def _ever_used(self) -> list[str]:
        namespaces = [
            name.removeprefix(self.prefix)
            for name in self.files.names(f"{self.root}/{self.prefix}*")
        ]
        return [name for name in namespaces if not name.endswith(STATE_NAMESPACE)]

    def _ever_written(self, namespaces: list[str]) -> list[Table]:
        return [
            self.table(TableSpec(namespace, name))
            for namespace in namespaces
            for name in self.files.names(f"{self.root}/{self.namespace(namespace)}/*")
        ]

    def tables(self) -> list[Table]:
        """Return all published tables and views, discovered by listing storage."""
        return [
            table for table in self._ever_written(self._ever_used()) if table.exists()
        ]

    def superseded_paths(self) -> list[str]:
        """List paths that no current version references, including those of dropped tables and streaming ledgers."""
        all_tables = self._ever_written([*self._ever_used(), STATE_NAMESPACE])
        return [path for table in all_tables for path in table.superseded_paths()]

    def drop_trial_namespaces(self) -> None:
        """Drop a pull request's CI namespaces and all their tables."""
        if not self.prefix:
            raise ValueError("Only the namespaces of a pull request can be dropped.")
        for table in self.tables():
            table.drop()
        if self.catalog:
            for namespace in self._ever_used():
                self.spark.sql(f"DROP DATABASE IF EXISTS `{self.namespace(namespace)}`")
