"""A warehouse root holding layer tables as versioned Parquet directories.

Every write of a table goes to a new directory ``<root>/<table>/version-<n>``; Spark's commit
protocol creates ``_SUCCESS`` only once all tasks have committed, so a version without it is an
interrupted write and is never read. Replacing a table is therefore all-or-nothing, and a table
can be read and rewritten in the same job (the next version never overwrites the one being read).
``remove_replaced`` deletes the versions that later writes of the same run have replaced; versions
left by earlier runs are for the storage owner to remove.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.sources.sinks import write_table

_VERSION = re.compile(r"^version-(\d+)$")


class Warehouse:
    """Versioned layer tables under one root path (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str, on_write=None):
        """``on_write(event, table)`` is called with ``"start"`` before and ``"done"`` after each
        write; an exception it raises stops the caller there (used to rehearse restarts)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write
        self._written: set[tuple[str, int]] = set()
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str, committed: bool) -> list[int]:
        base = self._Path(self.table_path(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if not (status.isDirectory() and m):
                continue
            if committed and not self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(m.group(1)))
        return sorted(found)

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        return self._versions(name, committed=True)

    def latest(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/version-{version:08d}"

    def write(self, name: str, df: DataFrame, partition_by=(), cluster_by=(), spread_by=(),
              fmt: str = "parquet", single_file: bool = False, in_place: bool = False, row_count=None) -> int:
        """Write ``df`` as the next version of ``name`` and return that version number.

        ``row_count`` (an ``Observation``) receives the number of rows written."""
        tried = self._versions(name, committed=False)
        version = (tried[-1] if tried else 0) + 1
        target = self.version_path(name, version)
        self._written.add((name, version))
        if self.on_write:
            self.on_write("start", name)
        write_table(df, target, partition_by, cluster_by,
                    mode="errorifexists", fmt=fmt,
                    spread_by=spread_by, single_file=single_file, in_place=in_place, row_count=row_count)
        if self.on_write:
            self.on_write("done", name)
        return version

    def remove(self, name: str, version: int) -> bool:
        """Delete a version that this object wrote; return whether there was anything to delete."""
        if (name, version) not in self._written:
            raise ValueError(f"version {version} of {name} was not written here")
        self._written.discard((name, version))
        return self._fs.delete(self._Path(self.version_path(name, version)), True)

    def remove_replaced(self, keep: dict[str, set[int]] | None = None) -> int:
        """Delete what this object wrote and no current table needs; return how many versions.

        The latest version of each table stays, and so do those named in ``keep``. Unfinished
        writes go too, so call this between loads, not during one.
        """
        current = {name: {self.latest(name), *(keep or {}).get(name, ())} for name, _ in self._written}
        replaced = [(n, v) for n, v in sorted(self._written) if v not in current[n]]
        return sum(self.remove(name, version) for name, version in replaced)

    def read(self, name: str, version: int | None = None, schema: StructType | None = None,
             fmt: str = "parquet") -> DataFrame:
        """Read a committed version (the latest by default).

        With ``schema``, columns (partition columns included) are read with the declared types
        and returned in the declared order.
        """
        if version is None:
            version = self.latest(name)
            if version is None:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(self.version_path(name, version))
        return df.select(*schema.fieldNames()) if schema is not None else df
