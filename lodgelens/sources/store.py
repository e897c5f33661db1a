"""A folder of versioned Parquet tables with atomic, multi-table publishing.

Layout under ``root``::

    <table>/v=<stamp>/part-*.parquet   one folder per written version
    <table>/v=<stamp>/month=<yyyy-mm>/part-*.parquet   the months one upsert changed
    _commits/day=<yyyymmdd>/c=<stamp>.tsv   "table<TAB>version" lines of one publish

Writing a table never touches an existing folder: each write goes to a new
version folder, and a publish becomes visible only when its commit file
appears, which happens in one step: the file is written under a temporary
name and then renamed. Readers follow the newest commit that names a table.
Hence

* several tables publish together: a reader sees all of one run or none of it;
* a run that stops partway leaves no commit, so readers keep the last good
  tables and a rerun simply publishes again;
* a table kept by month is the set of months that its newest commit lists, each with
  the version that wrote it last, so an upsert leaves the files of other months alone;
* replacing a table is never an append, and old versions stay readable until
  the owner of the folder removes them.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators.dedup import latest_per_key


def new_stamp() -> str:
    """A sortable, unique version stamp: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables below ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, month_files: int = 4):
        """``month_files`` is the number of files into which a month is written."""
        self.spark = spark
        self.month_files = month_files
        self.root = root.rstrip("/")

    # -- file system access through the Hadoop API, so any cluster store works
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    # -- writing
    def write(self, table: str, df: DataFrame, max_files: int | None = None) -> str:
        """Write a new version of ``table`` (not yet published); return its stamp."""
        stamp = new_stamp()
        out = df if not max_files else limit_files(df, max_files)
        (out.write.mode("errorifexists").option("compression", "snappy")
            .parquet(f"{self.root}/{table}/v={stamp}"))
        return stamp

    def commit(self, versions: dict[str, str]) -> str:
        """Publish the given table versions together; return the commit stamp."""
        stamp = new_stamp()
        jvm = self.spark._jvm
        day = time.strftime("%Y%m%d", time.gmtime())
        fs, folder = self._fs_path(f"{self.root}/_commits/day={day}")
        fs.mkdirs(folder)
        tmp = jvm.org.apache.hadoop.fs.Path(folder, f".c={stamp}.tsv.tmp")
        final = jvm.org.apache.hadoop.fs.Path(folder, f"c={stamp}.tsv")
        text = "".join(f"{t}\t{v}\n" for t, v in sorted(versions.items()))
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise OSError(f"could not publish commit {final}")
        return stamp

    def write_all(self, tables: dict[str, DataFrame], max_files: int | None = None) -> dict[str, str]:
        """Write new versions of several tables at once (not yet published).

        The writes are independent Spark jobs submitted from a small thread pool,
        so the scheduler runs them side by side instead of leaving cores idle
        between them. Any failure is raised after all writes have ended.
        """
        if len(tables) <= 1:
            return {name: self.write(name, df, max_files) for name, df in tables.items()}
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=min(4, len(tables))) as pool:
            futures = {name: pool.submit(self.write, name, df, max_files) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, tables: dict[str, DataFrame], max_files: int | None = None) -> dict[str, str]:
        """Write every table, then publish them all in one commit."""
        versions = self.write_all(tables, max_files)
        self.commit(versions)
        return versions

    # -- reading
    def _children(self, path: str, prefix: str, suffix: str = "") -> list[str]:
        fs, folder = self._fs_path(path)
        if not fs.exists(folder):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        return sorted((n for n in names if n.startswith(prefix) and n.endswith(suffix)), reverse=True)

    def _commits_newest_first(self):
        """Yield commit files (as paths below ``_commits``), newest first, one day at a time.

        Commit files lying directly in ``_commits`` (stores written before
        commits were grouped by day) come last: they are older than any day folder.
        """
        for day in self._children(f"{self.root}/_commits", "day="):
            for name in self._children(f"{self.root}/_commits/{day}", "c=", ".tsv"):
                yield f"{day}/{name}"
        yield from self._children(f"{self.root}/_commits", "c=", ".tsv")

    def _read_commit(self, name: str) -> dict[str, str]:
        jvm = self.spark._jvm
        fs, path = self._fs_path(f"{self.root}/_commits/{name}")
        stream = fs.open(path)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        pairs = (line.split("\t") for line in text.splitlines() if "\t" in line)
        return {t: v for t, v in pairs}

    def current_versions(self) -> dict[str, str]:
        """Table -> version of the newest commit naming each table (reads every commit)."""
        found: dict[str, str] = {}
        for name in self._commits_newest_first():
            for table, version in self._read_commit(name).items():
                found.setdefault(table, version)
        return found

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def version(self, table: str) -> str | None:
        """The published version of ``table``: newest commits are read first."""
        for name in self._commits_newest_first():
            version = self._read_commit(name).get(table)
            if version is not None:
                return version
        return None

    def path(self, table: str) -> str | None:
        """Folder of the published version of ``table``."""
        version = self.version(table)
        return version and self.version_path(table, version)

    def exists(self, table: str) -> bool:
        return self.path(table) is not None

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """The published version of ``table``, or the given ``version`` of it."""
        path = self.version_path(table, version) if version else self.path(table)
        if path is None:
            raise FileNotFoundError(f"no published version of table {table!r} in {self.root}")
        return self.spark.read.parquet(path)

    # -- keyed upserts
    def upsert(self, table: str, updates: DataFrame, keys: list[str],
               order_by: str | None = None, max_files: int | None = None,
               along_with: dict[str, DataFrame] | None = None) -> str:
        """Merge ``updates`` into ``table`` by ``keys`` and publish the result.

        Without ``order_by`` an update replaces the stored row of its key. With
        it, the row with the greatest ``order_by`` wins among stored and new
        rows, so an older update never replaces a newer row. Updates must hold
        at most one row per key (or rows equal on ``order_by`` that are
        identical). Applying the same updates twice changes nothing. Tables in
        ``along_with`` are published in the same commit.
        """
        if self.exists(table):
            current = self.read(table)
            if order_by is None:
                merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
            else:
                merged = latest_per_key(current.unionByName(updates), keys, order_by)
        else:
            merged = updates if order_by is None else latest_per_key(updates, keys, order_by)
        versions = self.write_all({table: merged, **(along_with or {})}, max_files)
        self.commit(versions)
        return versions[table]

    # -- tables kept by month
    def month_versions(self, table: str) -> dict[str, str]:
        """Month -> version that wrote it last, for a table kept by month; empty if there is none."""
        for name in self._commits_newest_first():
            found = {t.removeprefix(f"{table}/"): v for t, v in self._read_commit(name).items() if t.startswith(f"{table}/")}
            if found:
                return found
        return {}

    def read_months(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The published rows of a table kept by month, of all months or only of ``months``."""
        versions = self.month_versions(table)
        if not versions:
            raise FileNotFoundError(f"no published months of table {table!r} in {self.root}")
        paths = [f"{self.version_path(table, v)}/month={m}" for m, v in versions.items() if months is None or m in months]
        if not paths:
            month, version = next(iter(versions.items()))
            return self.read_months(table, [month]).limit(0)
        return self.spark.read.parquet(*paths)

    def upsert_months(self, table: str, updates: DataFrame, keys: list[str], date: str,
                      order_by: str | None = None) -> list[str]:
        """Merge ``updates`` into a table kept by month and return the months written.

        Rows win as in :meth:`upsert`. ``date`` names the column that gives a row's month;
        a key must not change its month. Updates that change nothing, because the same or
        a newer row is stored, are left out first. Only months with other updates are read
        whole and written anew, in one job and one commit with the months that stay.
        Rows without a date make up a month of their own.
        """
        month = F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))
        versions = self.month_versions(table)
        if versions:
            given = [r[0] for r in updates.select(month).distinct().collect()]
            compared = [*keys, order_by] if order_by else updates.columns
            stored = self.read_months(table, given).select(*[F.col(c).alias(f"_{c}") for c in compared])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in compared if c != order_by]
            if order_by:
                same.append(F.col(f"_{order_by}") >= F.col(order_by))
            updates = updates.join(stored, reduce(and_, same), "left_anti")
            # Stored once: the months it touches are needed before the merge is planned.
            updates = self.read(f"{table}_changes", self.write(f"{table}_changes", updates))
        months = [r[0] for r in updates.select(month).distinct().collect()]
        if not months:
            return []
        merged = updates if order_by is None else latest_per_key(updates, keys, order_by)
        if versions and set(months) & set(versions):
            current = self.read_months(table, months)
            merged = (latest_per_key(current.unionByName(updates), keys, order_by) if order_by
                      else current.join(updates.select(*keys), keys, "left_anti").unionByName(updates))
        stamp = new_stamp()
        rows = merged.withColumn("month", month)
        # A few tasks per month, so that neither a month nor its files are split over all tasks.
        (rows.repartition("month", F.pmod(F.xxhash64(*keys), F.lit(self.month_files)))
             .write.partitionBy("month").option("compression", "snappy").parquet(f"{self.root}/{table}/v={stamp}"))
        self.commit({f"{table}/{m}": v for m, v in {**versions, **dict.fromkeys(months, stamp)}.items()})
        return sorted(months)


def limit_files(df: DataFrame, max_files: int) -> DataFrame:
    """At most ``max_files`` output files without starving the upstream stages.

    ``coalesce`` would also run everything before it in ``max_files`` tasks;
    when the input is much wider, a repartition keeps the upstream work
    parallel and only the final write narrow.
    """
    if df.rdd.getNumPartitions() <= max_files * 4:
        return df.coalesce(max_files)
    return df.repartition(max_files)


def publish_results(results: dict[str, DataFrame], sink, max_files: int | None = None) -> None:
    """Replace the result tables in ``sink``: a :class:`TableStore` or a database target.

    With a store, all tables are written first and published in one commit.
    With a database target (anything with ``replace(df, table)``), the tables
    are replaced one by one; callers that need all-or-nothing visibility
    publish to a store first and copy the published tables.
    """
    if isinstance(sink, TableStore):
        sink.publish(results, max_files)
        return
    for name, df in results.items():
        sink.replace(df, name)
