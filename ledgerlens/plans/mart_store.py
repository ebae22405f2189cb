"""Stored tables that later processes find, one complete version at a time.

A version is a small file that names every table's folders.  It appears in one
step, by a rename, once all folders are written: a reader sees all tables of
one version or all of the version before, and a run that stops part-way leaves
nothing but unused folders.  The file with the highest number is the current
version, so a process needs only the store's root to find it.

Tables with a ``user_id`` are cut into buckets of users, a folder each.  A
change to some users writes their buckets anew and keeps the folders of all
others.

A store deletes only folders written through the same ``MartStore`` object.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_BUCKET = 5_000_000
MAX_PARTS_PER_BUCKET = 30
_BUCKET = "user_bucket"


@dataclass(frozen=True)
class Version:
    """What the store holds: each table's columns and folders, and the deliveries that went into it."""

    number: int
    as_of: str
    buckets: int
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, list] = field(default_factory=dict)

    def bucket_of(self, part: str) -> int | None:
        name = part.rsplit("/", 1)[-1]
        return int(name.removeprefix(f"{_BUCKET}=")) if name.startswith(_BUCKET) else None


def drop_relation(spark: SparkSession, name: str) -> None:
    """Remove a table or view from the catalog; the files of its rows stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {name}")


class MartStore:
    """Versions of the stored tables under ``root``, a folder that every executor and later process can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # Files -----------------------------------------------------------------
    def _path(self, relative: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{relative}")

    def _files(self):
        return self._path("versions").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _found(self, pattern: str) -> list[str]:
        """Paths below the root that match ``pattern``, relative to the root."""
        depth = pattern.count("/") + 1
        found = self._files().globStatus(self._path(pattern)) or []
        return ["/".join(status.getPath().toUri().getPath().rsplit("/", depth)[1:]) for status in found]

    # Versions --------------------------------------------------------------
    def latest(self) -> Version | None:
        """The current version, or none in a new store."""
        names = self._found("versions/*.json")
        if not names:
            return None
        text = self.spark.read.text(f"{self.root}/{max(names)}", wholetext=True).first()[0]
        return Version(**json.loads(text))

    def publish(self, version: Version) -> Version:
        """Make ``version`` the current one; fails if another run has published its number meanwhile."""
        jvm = self.spark._jvm
        name = f"versions/{version.number:010d}.json"
        draft = f"versions/_draft-{uuid.uuid4().hex}"
        out = self._files().create(self._path(draft), False)
        try:
            out.write(json.dumps(asdict(version)).encode())
        finally:
            out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._path(name).toUri(), self.spark._jsc.hadoopConfiguration()
        )
        never_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(self._path(draft), self._path(name), never_overwrite)
        return version

    # Tables ----------------------------------------------------------------
    def new_version(self, as_of: str, rows: int) -> Version:
        """An empty version to follow the current one, with buckets for a largest table of ``rows`` rows."""
        before = self.latest()
        return Version(before.number + 1 if before else 1, str(as_of), max(1, math.ceil(rows / ROWS_PER_BUCKET)))

    def write(self, version: Version, table: str, df: DataFrame) -> list[str]:
        """Write rows to a new folder and return its parts; ``version`` says into how many buckets."""
        folder = f"data/{table}/{uuid.uuid4().hex}"
        self._written.add(folder)
        if "user_id" not in df.columns:
            df.write.parquet(f"{self.root}/{folder}")
            return [folder]
        # A bucket with a very busy user is split over several tasks.
        rows = df.withColumn(_BUCKET, self.bucket(version)).hint("rebalance", _BUCKET)
        rows.write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}")
        return sorted(self._found(f"{folder}/{_BUCKET}=*"))

    def add(self, version: Version, table: str, df: DataFrame, parts: list[str] | None = None) -> Version:
        """``version`` with ``df`` stored as ``table``, beside the given earlier parts."""
        written = self.write(version, table, df)
        return self.with_parts(version, table, df.schema, [*(parts or []), *written])

    def with_parts(self, version: Version, table: str, schema: StructType, parts: list[str]) -> Version:
        schemas = {**version.schemas, table: schema.jsonValue()}
        return replace(version, schemas=schemas, parts={**version.parts, table: parts})

    def read(self, version: Version, table: str, parts: list[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        parts = version.parts[table] if parts is None else parts
        schema = StructType.fromJson(version.schemas[table])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{part}" for part in parts])

    @staticmethod
    def bucket(version: Version) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(version.buckets)).cast("int")

    def replace_users(self, version: Version, table: str, users: DataFrame, rows: DataFrame) -> Version:
        """``version`` with ``rows`` in place of all rows of ``users`` (``user_id``, each once) in ``table``.

        Only the buckets of those users are written anew, and with them any
        that many small deliveries have left in many pieces.
        """
        touched = {row[0] for row in users.select(self.bucket(version)).distinct().collect()}
        by_bucket: dict[int, list[str]] = {}
        for part in version.parts[table]:
            by_bucket.setdefault(version.bucket_of(part), []).append(part)
        touched |= {bucket for bucket, parts in by_bucket.items() if len(parts) > MAX_PARTS_PER_BUCKET}
        old = [part for bucket, parts in by_bucket.items() if bucket in touched for part in parts]
        kept = self.read(version, table, old).join(users, "user_id", "left_anti").select(*rows.columns)
        untouched = [part for bucket, parts in by_bucket.items() if bucket not in touched for part in parts]
        return self.add(version, table, kept.unionByName(rows), untouched)

    def row_changes(self, before: Version, after: Version, table: str) -> tuple[int, int]:
        """Rows of ``after`` missing from ``before``, and the other way round; copies count, and NULL equals NULL.

        Parts that both versions share hold the same rows and aren't read.
        """
        old, new = before.parts[table], after.parts[table]
        gone = self.read(before, table, [p for p in old if p not in set(new)]).withColumn("_change", F.lit(-1))
        came = self.read(after, table, [p for p in new if p not in set(old)]).withColumn("_change", F.lit(1))
        columns = [c for c in came.columns if c != "_change"]
        changes = came.unionByName(gone).groupBy(*columns).agg(F.sum("_change").alias("_change"))
        added, removed = changes.agg(
            F.sum(F.greatest("_change", F.lit(0))), F.sum(F.greatest(-F.col("_change"), F.lit(0)))
        ).first()
        return added or 0, removed or 0

    # Clearing --------------------------------------------------------------
    def clear_unused(self, current: Version) -> list[str]:
        """Delete what ``current`` doesn't use and this object has written; return the unused folders of earlier runs."""
        used = {part for parts in current.parts.values() for part in parts}
        held = self._found(f"data/*/*/{_BUCKET}=*")
        cut = {part.rsplit("/", 1)[0] for part in held}
        unused = [part for part in [*held, *(f for f in self._found("data/*/*") if f not in cut)] if part not in used]
        others = []
        for part in unused:
            folder = "/".join(part.split("/")[:3])
            if folder in self._written:
                self._files().delete(self._path(part), True)
            else:
                others.append(part)
        return others

    # Queries ---------------------------------------------------------------
    def register(self, version: Version, tables: list[str]) -> None:
        """Let SQL find ``tables`` (``subject.name``) of a version, as views that can't be written to."""
        for table in tables:
            subject, name = table.split(".")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {subject}")
            schema = StructType.fromJson(version.schemas[table])
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            drop_relation(self.spark, table)
            drop_relation(self.spark, f"{table}_parts")
            self.spark.sql(
                f"CREATE TABLE {table}_parts ({columns}, _part INT) USING parquet PARTITIONED BY (_part) "
                f"LOCATION '{self.root}/data/{table}'"
            )
            parts = " ".join(f"PARTITION (_part={i}) LOCATION '{self.root}/{p}'" for i, p in enumerate(version.parts[table]))
            if parts:
                self.spark.sql(f"ALTER TABLE {table}_parts ADD {parts}")
            names = ", ".join(f"`{f.name}`" for f in schema)
            self.spark.sql(f"CREATE VIEW {table} AS SELECT {names} FROM {table}_parts")

    def query(self, statement: str, tables: list[str]) -> DataFrame:
        """The result of one SQL query over ``tables`` of the current version; anything but a query is refused."""
        version = self.latest()
        if version is None:
            raise AnalysisException(f"Nothing has been stored under {self.root} yet")
        self.register(version, tables)
        return self.spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
