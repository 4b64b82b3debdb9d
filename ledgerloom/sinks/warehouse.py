"""Catalog tables that are replaced safely: whole, one partition at a time, or together.

Nothing is overwritten in place.  New rows are first written to a fresh folder, as a staging
table with the target's layout (so bucketed files carry their bucket ids).  Then the catalog
switches to them:

* ``commit`` records all switches of a load, and the marks that say how far it got, with
  one catalog call.  From then on the load counts as done: the switches follow at once, and after a
  stop in between the next session that opens the warehouse finishes them.
* A stop before that call leaves every table as it was.

Appended rows take part in this as partitions of their own (``write_part``), so that a load can
add to some tables and replace others, all at once.  Columns whose names begin with ``_`` say where
rows are stored; ``table`` leaves them out.

Tables are external.  ``remove_dead_files`` deletes folders that no table points to any more, if this
very object wrote them; those of earlier runs are left for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import tasks_for

#: The table whose properties hold marks and the switches still to do.
JOURNAL = "_journal"


class Warehouse:
    """A catalog database whose tables live under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = "ledgerloom",
                 buckets: int = 3, fmt: str = "parquet"):
        """``buckets``: hash buckets on the bucket column of bucketed tables (the reporting
        tables); ``fmt``: file format of every table, ``parquet`` or ``orc``."""
        if fmt not in ("parquet", "orc"):
            raise ValueError(f"unsupported table format {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        self.fmt = fmt
        self._written: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_db'")
        if not self.exists(JOURNAL):
            spark.sql(f"CREATE TABLE {self.qualified(JOURNAL)} (note string) USING {fmt} LOCATION '{self.root}/{JOURNAL}'")
        self._switch()

    # names -----------------------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def stored(self, name: str) -> DataFrame:
        """A table with all its columns."""
        return self.spark.table(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """A table without the columns that only say where its rows are stored."""
        rows = self.stored(name)
        return rows.drop(*[c for c in rows.columns if c.startswith("_")])

    def _fresh(self, name: str) -> str:
        stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        self._written.append(f"{self.root}/{name}/{stamp}-{uuid.uuid4().hex[:8]}")
        return self._written[-1]

    def _stage(self, name: str, df: DataFrame, path: str, partition_by: str | None,
               bucket_by: str | None) -> str:
        stage = f"_stage_{name}_{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.fmt).option("path", path)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if bucket_by:
            writer = writer.bucketBy(self.buckets, bucket_by)
        writer.saveAsTable(f"`{self.database}`.`{stage}`")
        return stage

    def _spread(self, df: DataFrame, partition_by: str | None,
                bucket_by: str | None = None, partitions: int | None = None, rows: int = 0) -> DataFrame:
        """Give each writer task a contiguous range of (partition, bucket key).

        Range partitioning samples the rows, so a heavy day is split over several tasks
        while light days share one; each task writes only the files of its own range.  For a few
        ``partitions`` the number of tasks is left to adaptive execution, which joins small neighbouring
        ranges; many of them are always written by many tasks, as each makes files of its own.
        """
        if not partition_by:
            return df
        order = [partition_by] + ([bucket_by] if bucket_by else [])
        width = tasks_for(self.spark, rows)
        return df.repartitionByRange(*order) if partitions is not None and partitions < width else df.repartitionByRange(width, *order)

    # writes ----------------------------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: str | None = None, bucket_by: str | None = None,
              near: str | None = None, spread: bool = True, rows: int = 0) -> dict:
        """Write all new rows of ``name``; they count once the returned switch is committed.

        ``near``: without buckets, rows with close values of this column share files.  ``spread`` is False for rows that
        already lie in ranges of the partition column.  ``rows``: about how many there are; many take more tasks."""
        stage = self._stage(name, self._spread(df, partition_by, bucket_by or near, rows=rows) if spread else df, self._fresh(name), partition_by, bucket_by)
        return {"table": name, "stage": stage}

    def write_partitions(self, name: str, df: DataFrame, partition_by: str, values: list,
                         bucket_by: str | None = None, near: str | None = None, spread: bool = True) -> dict:
        """Write the new rows of some partitions; ``df`` must hold only those ``values``.

        A value without rows loses its partition; other partitions keep their files."""
        if not self.exists(name):
            return self.write(name, df, partition_by, bucket_by, near, spread)
        path = self._fresh(name)
        df = self._spread(df, partition_by, bucket_by or near, len(values)) if spread else df
        stage = self._stage(name, df, path, partition_by, bucket_by)
        filled = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS `{self.database}`.`{stage}`").collect()}
        self.spark.sql(f"DROP TABLE `{self.database}`.`{stage}`")
        texts = [v.isoformat() if hasattr(v, "isoformat") else str(v) for v in values]
        return {"table": name, "by": partition_by, "from": path,
                "filled": [t for t in texts if f"{partition_by}={t}" in filled],
                "empty": [t for t in texts if f"{partition_by}={t}" not in filled]}

    def write_part(self, name: str, df: DataFrame, value: str | int | None = None, by: str = "_run") -> dict:
        """Write rows as the partition ``value`` of ``by``, in place of that partition's rows.

        Without a value they are a partition of their own, added to what the table holds."""
        path = self._fresh(name)
        df.write.format(self.fmt).save(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return {"table": name, "by": by, "value": uuid.uuid4().hex if value is None else str(value), "from": path, "columns": columns}

    def staged(self, switch: dict) -> DataFrame:
        """The rows written for a switch that is not yet committed."""
        if "columns" in switch:
            return self.spark.read.format(self.fmt).load(switch["from"])
        return self.spark.read.format(self.fmt).table(f"`{self.database}`.`{switch['stage']}`")

    def commit(self, switches: list[dict], *, forget: str | None = None, **marks: str) -> None:
        """Make written rows count, all at once, together with marks that a restart can read.

        Earlier marks whose names begin with ``forget`` are emptied by the same commit."""
        old = {} if forget is None else {k: "" for k in self._journal() if k.startswith(f"mark.{forget}")}
        values = {"pending": json.dumps(switches), **old, **{f"mark.{k}": str(v) for k, v in marks.items()}}
        pairs = ", ".join("'{}'='{}'".format(k, v.replace("\\", "\\\\").replace("'", "\\'")) for k, v in values.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(JOURNAL)} SET TBLPROPERTIES ({pairs})")
        self._switch()

    def mark(self, name: str) -> str | None:
        """What the last commit with this mark said."""
        return self._journal().get(f"mark.{name}")

    def _journal(self) -> dict[str, str]:
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(JOURNAL)}").collect()}

    def _switch(self) -> None:
        """Do the committed switches.  Each may run again after a stop at any point."""
        pending = json.loads(self._journal().get("pending") or "[]")
        for switch in pending:
            self._apply(switch)
        if pending:
            self.spark.sql(f"ALTER TABLE {self.qualified(JOURNAL)} SET TBLPROPERTIES ('pending'='[]')")

    def _apply(self, switch: dict) -> None:
        name = self.qualified(switch["table"])
        if "drop" in switch:
            self.drop(switch["table"])
        elif "columns" in switch:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({switch['columns']}, `{switch['by']}` string) USING {self.fmt} "
                           f"PARTITIONED BY (`{switch['by']}`) LOCATION '{self.root}/{switch['table']}/_parts'")
            part = f"PARTITION (`{switch['by']}`='{switch['value']}')"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{switch['from']}'")
            self.spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{switch['from']}'")
        elif "stage" in switch:
            if not self.exists(switch["stage"]):
                return  # renamed before the stop
            stage = f"`{self.database}`.`{switch['stage']}`"
            if self._same_layout(switch["table"], switch["stage"]):
                place = self.spark.sql(f"DESCRIBE FORMATTED {stage}").where("col_name = 'Location'").first()["data_type"]
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
                self.spark.sql(f"DROP TABLE {stage}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                self.spark.sql(f"ALTER TABLE {stage} RENAME TO {name}")
        else:
            for text in switch["empty"]:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({switch['by']}='{text}')")
            held = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
            places = {text: f"PARTITION ({switch['by']}='{text}') {{}} '{switch['from']}/{switch['by']}={text}'" for text in switch["filled"]}
            new = [place.format("LOCATION") for text, place in places.items() if f"{switch['by']}={text}" not in held]
            if new:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new)}")
            for text, place in places.items():
                if f"{switch['by']}={text}" in held:
                    self.spark.sql(f"ALTER TABLE {name} {place.format('SET LOCATION')}")
        if "drop" not in switch:
            self.spark.sql(f"REFRESH TABLE {name}")

    def _same_layout(self, name: str, stage: str) -> bool:
        """Whether a table can keep its definition and only point to new files."""
        if not self.exists(name):
            return False
        old, new = ([(c.name, c.dataType, c.isPartition, c.isBucket) for c in self.spark.catalog.listColumns(f"{self.database}.{t}")]
                    for t in (name, stage))
        return old == new and not any(c[2] for c in old)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None,
                bucket_by: str | None = None) -> DataFrame:
        """Replace all rows of ``name``, keeping the definition of an unpartitioned table."""
        self.commit([self.write(name, df, partition_by, bucket_by)])
        return self.table(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str, values: list,
                           bucket_by: str | None = None) -> DataFrame:
        """Replace the partitions ``values`` of ``name`` with the rows of ``df``."""
        self.commit([self.write_partitions(name, df, partition_by, values, bucket_by)])
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table, which is created if it isn't there."""
        self.commit([self.write_part(name, df)])
        return self.table(name)

    def drop(self, name: str) -> None:
        """Forget a table; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def files(self, name: str) -> list[str]:
        """The files that a table's rows are read from."""
        return self.stored(name).inputFiles()

    def remove_dead_files(self) -> list[str]:
        """Delete folders that this object wrote and that no table uses any more; returns them.

        Only committed tables count as users, so call it between loads.  A query that began before
        the last switch may still read the old files: let such queries end first."""
        self._switch()
        names = [r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{self.database}`").where("not isTemporary").collect()]
        used = [f for name in names for f in self.files(name)]
        used += [self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(n)}").where("col_name = 'Location'").first()["data_type"] for n in names]
        parts = {part for path in used for part in path.split("/")}
        dead = [path for path in self._written if path.rpartition("/")[2] not in parts]
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for path in dead:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        self._written = [path for path in self._written if path not in dead]
        return dead
