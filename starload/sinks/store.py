"""A versioned Parquet table store with atomic replacement.

Each write of a table (or of one partition of it, such as the document feed
of ``FACT_Sales``) goes to a new version folder ``v000001``, ``v000002``...
Spark's job commit writes ``_SUCCESS`` last, so a version is visible only
once complete: readers take the highest committed version and never see a
half-written table. Nothing is renamed or deleted; older versions stay as
history. One writer per table is assumed.

Appended rows go to folders of their own (``a000002``...), which add to the
version before them: rows already stored are neither read nor rewritten.

Progress of a multi-stage run is recorded as marker files under
``_runs/<run_id>/`` so that a stopped run can be resumed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.sources.tables import conform, fill_columns

COMMITTED = "_SUCCESS"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths -------------------------------------------------------------
    def _table_dir(self, name: str, partition: str | None = None) -> str:
        return f"{self.root}/{name}" + (f"/{partition}" if partition else "")

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _committed(self, base: str, kinds: str) -> list[str]:
        """Complete folders ``<kind><number>...`` under ``base``, by number."""
        names = sorted((v for v in self._list(base) if v[0] in kinds and v[1:7].isdigit()), key=lambda v: v[1:7])
        return [v for v in names if self._exists(f"{base}/{v}/{COMMITTED}")]

    def is_complete(self, folder: str) -> bool:
        """Whether Spark has written the folder under the root to its end."""
        return self._exists(f"{self.root}/{folder}/{COMMITTED}")

    def committed_versions(self, name: str, partition: str | None = None) -> list[str]:
        return self._committed(self._table_dir(name, partition), "v")

    def current_paths(self, name: str, partition: str | None = None) -> list[str]:
        """Folders that make up a table or one partition now: its latest version, and what was appended since."""
        base = self._table_dir(name, partition)
        names = self._committed(base, "va")
        versions = [i for i, v in enumerate(names) if v[0] == "v"]
        return [f"{base}/{v}" for v in names[versions[-1] if versions else 0:]]

    def _next_version(self, name: str, partition: str | None) -> str:
        numbers = [int(v[1:7]) for v in self._list(self._table_dir(name, partition)) if v[0] in "va" and v[1:7].isdigit()]
        return f"{max(numbers, default=0) + 1:06d}"

    def partitions(self, name: str) -> list[str]:
        return sorted(p for p in self._list(self._table_dir(name)) if "=" in p)

    # -- reading and writing ----------------------------------------------
    def exists(self, name: str) -> bool:
        return any(self.current_paths(name, p) for p in (None, *self.partitions(name)))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed version (of every partition) with what was appended to it, or None."""
        groups = [self.current_paths(name, part) for part in (None, *self.partitions(name))]
        frames = [self.spark.read.parquet(*paths) for paths in groups if paths]
        if not frames:
            return None
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        return conform(df, schema, name) if schema is not None else df

    def replace(self, name: str, df: DataFrame, partition: str | None = None, schema: T.StructType | None = None) -> str:
        """Write ``df`` as the new version of a table or of one partition."""
        if schema is not None:
            df = conform(df, schema, name)
        path = f"{self._table_dir(name, partition)}/v{self._next_version(name, partition)}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, name: str, df: DataFrame, schema: T.StructType, batch: str, partition: str | None = None) -> bool:
        """Add rows by column name; columns that ``df`` lacks are null, unknown ones fail.

        Rows already stored stay in their files. ``batch`` names what is
        appended: a batch that is already there is not written again, so a job
        that was stopped can simply run again. Returns whether rows were written.
        """
        rows = fill_columns(df, schema, name)
        base = self._table_dir(name, partition)
        if any(v[8:] == batch for v in self._committed(base, "a")):
            return False
        rows.write.mode("errorifexists").parquet(f"{base}/a{self._next_version(name, partition)}-{batch}")
        return True

    def read_paths(self, paths: Iterable[str], schema: T.StructType) -> DataFrame:
        """Rows of version folders, such as ``current_paths`` named earlier; no folder gives no rows."""
        paths = list(paths)
        return conform(self.spark.read.parquet(*paths), schema) if paths else self.spark.createDataFrame([], schema)

    # -- tables rewritten a few partitions at a time ---------------------------
    def replace_partitions(self, name: str, df: DataFrame, column: str, touched: Iterable[str] = ()) -> str:
        """One job writes a new version of the partitions in ``df`` and in ``touched``.

        Other partitions keep their latest earlier version, so a batch that
        touches a few partitions rewrites only those. A partition named in
        ``touched`` (``column=value``) that ``df`` has no rows for is empty
        from now on.
        """
        path = f"{self._table_dir(name)}/v{self._next_version(name, None)}"
        for partition in touched:
            self._fs.mkdirs(self._Path(f"{path}/{partition}"))
        # The folder is this call's own; it becomes visible when Spark commits it.
        df.write.mode("append").partitionBy(column).parquet(path)
        return path

    def partition_paths(self, name: str) -> dict[str, str]:
        """Latest committed folder of every partition of a table written by
        :meth:`replace_partitions`."""
        latest: dict[str, str] = {}
        base = self._table_dir(name)
        for v in self.committed_versions(name):
            for part in self._list(f"{base}/{v}"):
                if "=" in part:
                    latest[part] = f"{base}/{v}/{part}"
        return latest

    def read_partitions(self, name: str, only: list[str] | None = None) -> DataFrame | None:
        """The latest copy of each partition (or of the ``only`` ones), as one relation.

        The folders come from different versions, so they are read as plain
        paths and the partition value is recovered from each file's path.
        """
        from pyspark.sql import functions as F

        paths = self.partition_paths(name)
        chosen = [(k, p) for k, p in sorted(paths.items()) if (only is None or k in only) and self._list(p)]
        if not chosen:
            return None
        column = chosen[0][0].split("=", 1)[0]
        df = self.spark.read.parquet(*[p for _, p in chosen])
        value = F.regexp_extract(F.col("_metadata.file_path"), f"/{column}=([^/]+)/", 1)
        return df.withColumn(column, value)

    # -- run progress --------------------------------------------------------
    def _marker(self, run_id: str, step: str) -> str:
        return f"{self.root}/_runs/{run_id}/{step}"

    def mark_done(self, run_id: str, step: str) -> None:
        out = self._fs.create(self._Path(self._marker(run_id, step)), True)
        out.close()

    def is_done(self, run_id: str, step: str) -> bool:
        return self._exists(self._marker(run_id, step))

    def done_steps(self, run_id: str) -> list[str]:
        return self._list(f"{self.root}/_runs/{run_id}")

    def tables(self) -> Iterable[str]:
        return [t for t in self._list(self.root) if not t.startswith("_")]
