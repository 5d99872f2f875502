"""A warehouse folder whose tables change only by atomic commits.

Each write of a table goes to a fresh version folder that no reader knows
about. A commit then records, in one small JSON file written by a Spark
job, the version folder of every table plus the finished stage and the
surrogate-key high-water marks. Readers follow the newest commit, so they
see all tables of a commit or none of them; an interrupted stage leaves
only unreferenced folders behind. A restarted load reads the commits to
skip the stages already finished.

A commit is finished once its one JSON file stands in its folder. A load that
dies while writing it leaves only hidden temporary files there, which readers
skip, and the next load writes the same commit number to a folder of its own.

A large table can be kept in parts, stored as ``<table>@<part>``. A load then
writes and repoints only the parts that it touches; the files of the others
stay where they are.

The folder is written by one load at a time; two that write at once are not
coordinated, but the next reader reports them. A store object reads the commit
log once and then follows its own commits; ``refresh()`` picks up commits made
elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("formats", T.MapType(T.StringType(), T.StringType())),
        T.StructField("high_water", T.MapType(T.StringType(), T.LongType())),
    ]
)


PART = "part"
# Stage of a commit that takes back the earlier stages of its run.
ROLLED_BACK = "rolled_back"


class StoreError(RuntimeError):
    """The commit log cannot be followed."""


@dataclass
class Commit:
    number: int
    run_id: str | None = None
    stage: str | None = None
    rows_out: int = 0
    tables: dict[str, str] = field(default_factory=dict)
    formats: dict[str, str] = field(default_factory=dict)
    high_water: dict[str, int] = field(default_factory=dict)


class TableStore:
    """Versioned Parquet tables under ``root`` with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Commit] | None = None

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def refresh(self) -> None:
        """Forget the cached commit log; the next call reads it again."""
        self._log = None

    def history(self) -> list[Commit]:
        """All commits, oldest first."""
        if self._log is None:
            self._log = self._read_log()
        return list(self._log)

    def _read_log(self) -> list[Commit]:
        try:
            df = self.spark.read.schema(
                T.StructType(COMMIT_SCHEMA.fields + [T.StructField("commit", T.StringType())])
            ).json(self._commits)
            rows = df.collect()
        except Exception as e:  # an empty store has no commit folder yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise
        out = [
            Commit(int(r["commit"].split(".")[0]), r["run_id"], r["stage"], r["rows_out"] or 0, dict(r["tables"] or {}),
                   dict(r["formats"] or {}), dict(r["high_water"] or {}))
            for r in rows
        ]
        out.sort(key=lambda c: c.number)
        twice = [a.number for a, b in zip(out, out[1:]) if a.number == b.number]
        if twice:
            raise StoreError(f"two loads wrote commit {twice[0]} of {self.root} at the same time; keep one of its files")
        return out

    def head(self) -> Commit:
        h = self.history()
        return h[-1] if h else Commit(0)

    def finished(self, run_id: str) -> dict[str, int]:
        """Stages of ``run_id`` committed since it was last rolled back, with
        their rows_out, in the order of their latest commits."""
        done: dict[str, int] = {}
        for c in self.history():
            if c.run_id == run_id and c.stage == ROLLED_BACK:
                done.clear()
            elif c.run_id == run_id and c.stage:
                done.pop(c.stage, None)
                done[c.stage] = c.rows_out
        return done

    def roll_back(self, run_id: str, tables: Iterable[str]) -> None:
        """Point ``tables`` to what they were before ``run_id`` began (or was
        last rolled back), so that the run can start anew. Issued surrogate
        keys stay used."""
        before, started = Commit(0), False
        for c in self.history():
            if c.run_id == run_id:
                started = c.stage != ROLLED_BACK
            if not started:
                before = c
        self.commit({t: before.tables.get(t) for t in tables}, run_id=run_id, stage=ROLLED_BACK)

    def tables(self) -> list[str]:
        return sorted({name.split("@")[0] for name in self.head().tables})

    def read(
        self, name: str, parts: Iterable | None = None, pending: dict[str, str | None] | None = None,
    ) -> DataFrame:
        """A whole table, or only the given ``parts`` of one kept in parts;
        ``pending`` versions are read as if they were committed."""
        head = self.head()
        tables = head.tables | (pending or {})
        if name not in tables:
            raise KeyError(f"table {name} is not in the store")
        wanted = None if parts is None else {f"{name}@{p}" for p in parts}
        stored = [p for n, p in sorted(tables.items())
                  if p and n.startswith(f"{name}@") and (wanted is None or n in wanted)]
        fmt = head.formats.get(name, "parquet")
        return self.spark.read.format(fmt).load([tables[name], *stored])

    def write_parts(self, name: str, df: DataFrame, part: Column, touched: Iterable) -> dict[str, str | None]:
        """Write all rows of the ``touched`` parts to a fresh folder.

        Returns what to commit: None for parts left without rows. Large parts
        get several files.
        """
        folder = f"{self.root}/{name}/v-{uuid.uuid4().hex[:16]}"
        df.withColumn(PART, part).hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(folder)
        schema = T.StructType([*df.schema.fields, T.StructField(PART, T.StringType())])
        filled = {r[0] for r in self.spark.read.schema(schema).parquet(folder).select(PART).distinct().collect()}
        return {f"{name}@{p}": f"{folder}/{PART}={p}" if str(p) in filled else None for p in touched}

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """The table, or an empty one of ``schema`` when it is not published
        (a cleared staging table, for example)."""
        if name in self.head().tables:
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new, not yet visible version of ``name``; returns its folder."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:16]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def commit(
        self,
        versions: dict[str, str | None],
        run_id: str | None = None,
        stage: str | None = None,
        rows_out: int = 0,
        high_water: dict[str, int] | None = None,
        formats: dict[str, str] | None = None,
    ) -> Commit:
        """Publish ``versions`` (a None path drops the table) together with
        the stage record, in one atomic step."""
        head = self.head()
        tables = dict(head.tables)
        requested = formats or {}
        formats = dict(head.formats)
        for name, path in versions.items():
            if path is None:
                tables.pop(name, None)
                formats.pop(name, None)
            else:
                tables[name] = path
                formats[name] = "parquet"
        formats.update({n: f for n, f in requested.items() if n in tables})
        hw = dict(head.high_water)
        hw.update(high_water or {})
        number = head.number + 1
        row = (run_id, stage, int(rows_out), tables, formats, hw)
        log = self.history()
        self._log = None  # should the write fail, look at what it left
        (
            self.spark.createDataFrame([row], COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self._commits}/commit={number}.{uuid.uuid4().hex[:8]}")
        )
        commit = Commit(number, run_id, stage, rows_out, tables, formats, hw)
        self._log = [*log, commit]
        return commit

    def replace(self, tables: dict[str, DataFrame], **commit_args) -> Commit:
        """Write every table, then publish them all in one commit."""
        versions = {name: self.write(name, df) for name, df in tables.items()}
        return self.commit(versions, **commit_args)


def row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
