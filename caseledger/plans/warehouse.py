"""The warehouse: declared tables stored as Parquet under one root folder.

Each table lives in a *generation* folder ``<root>/<table>/<generation>``; inside it,
every load writes its own ``load_id=<id>`` folder.  The Spark catalog holds one
external table per name that points at the current generation, so

* an append adds a new load folder and never rewrites old files;
* a replace, reset or validated reload writes a new generation and then switches
  the catalog pointer (``ALTER TABLE ... SET LOCATION``), a metadata-only step, so
  readers see the old rows or the new rows and never a half-written table;
* a streaming micro-batch writes ``load_id=<stream>-<batch>`` with overwrite, so a
  replayed batch replaces its own output and never doubles it.

Loads may store an ``origin`` with each row: the object, document or archive member that it came from.  It isn't one of
the declared columns, so only reads that ask for it see it.

The tables of the star schemas are all joined on one key.  Their files are bucketed and
sorted by it, and each load is a partition in the catalog, so that they join without a
shuffle.

Old generations stay on storage for time travel and rollback; expiring them is a
retention decision for the operator.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger.schemas import BUCKET_KEY, BUCKETED_TABLES, TABLES, WAREHOUSE_TABLES, ddl

LOAD_COLUMN = "load_id"
ORIGIN = T.StructField("origin", T.StructType([T.StructField(name, T.StringType()) for name in ("source", "unit", "member")]))


class Warehouse:
    """Declared tables under ``root``, registered in the catalog database ``database``.

    New bucketed tables get ``buckets`` buckets, by default as many as the session's shuffles have partitions.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "caseledger_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    # -- naming -------------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def location(self, table: str) -> str:
        rows = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
                .filter(F.col("col_name") == "Location").select("data_type").collect())
        return rows[0][0]

    def _new_generation(self, table: str) -> str:
        return f"{self.root}/{table}/g-{uuid.uuid4().hex[:16]}"

    @staticmethod
    def schema(table: str) -> T.StructType:
        return TABLES[table]

    # -- lifecycle ----------------------------------------------------------
    def _write_empty(self, table: str, location: str) -> None:
        """Create an empty version: only its folder, through the Hadoop file system API.

        Reads give the declared schema, so an empty folder is an empty table and no
        Spark job is needed to start a new version.
        """
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{location}/{LOAD_COLUMN}=empty")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def _create_bucketed(self, name: str, table: str, location: str) -> None:
        """Put the bucketed table ``name``, with the columns of ``table``, over the loads found in ``location``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({ddl(table)}, `{LOAD_COLUMN}` STRING) USING parquet "
                       f"PARTITIONED BY (`{LOAD_COLUMN}`) CLUSTERED BY (`{BUCKET_KEY}`) SORTED BY (`{BUCKET_KEY}`) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def _point(self, table: str, location: str) -> None:
        if table in BUCKETED_TABLES:
            self._create_bucketed(table, table, location)
        elif self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({ddl(table)}, "
                           f"`{LOAD_COLUMN}` STRING) USING parquet LOCATION '{location}'")

    def create_tables(self, tables: list[str] = WAREHOUSE_TABLES) -> None:
        """Create each table that does not exist yet, empty."""
        for table in tables:
            if not self.exists(table):
                location = self._new_generation(table)
                self._write_empty(table, location)
                self._point(table, location)

    def reset_tables(self, tables: list[str] = WAREHOUSE_TABLES) -> None:
        """Point every table at a new, empty generation (the drop-and-create step)."""
        for table in tables:
            location = self._new_generation(table)
            self._write_empty(table, location)
            self._point(table, location)

    def drop_tables(self, tables: list[str] = WAREHOUSE_TABLES) -> None:
        """Remove the tables from the catalog; their folders stay for the operator."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    # -- reads --------------------------------------------------------------
    def read(self, table: str, with_load_id: bool = False, with_origin: bool = False) -> DataFrame:
        """The current rows of a table, with the declared column types.

        ``with_origin`` adds where each row came from, NULL if its load didn't store that.
        """
        if table in BUCKETED_TABLES:
            df = self.spark.table(self.qualified(table))
            return df if with_load_id else df.drop(LOAD_COLUMN)
        origin = [ORIGIN] if with_origin else []
        schema = T.StructType(self.schema(table).fields + origin + [T.StructField(LOAD_COLUMN, T.StringType())])
        df = self.spark.read.schema(schema).parquet(self.location(table))
        return df if with_load_id else df.drop(LOAD_COLUMN)

    # -- writes -------------------------------------------------------------
    def _conformed(self, table: str, df: DataFrame, *more: str) -> DataFrame:
        more += (ORIGIN.name,) if ORIGIN.name in df.columns else ()
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(table).fields], *more)

    def append(self, table: str, df: DataFrame, load_id: str | None = None,
               sort_by: list[str] | None = None) -> dict[str, int]:
        """Append rows as a new load; returns ``{"rows": n}`` observed during the write."""
        load_id = load_id or f"load-{uuid.uuid4().hex[:16]}"
        if table in BUCKETED_TABLES:
            return self._insert(table, table, df, load_id)
        return self._write(table, df, f"{self.location(table)}/{LOAD_COLUMN}={load_id}", "errorifexists",
                           sort_by)

    def write_batch(self, table: str, df: DataFrame, load_id: str,
                    sort_by: list[str] | None = None) -> dict[str, int]:
        """Write one idempotent load: a rerun with the same id replaces its own rows."""
        if table in BUCKETED_TABLES:
            return self._insert(table, table, df, load_id)
        return self._write(table, df, f"{self.location(table)}/{LOAD_COLUMN}={load_id}", "overwrite", sort_by)

    def _insert(self, name: str, table: str, df: DataFrame, load_id: str) -> dict[str, int]:
        """Write the partition ``load_id`` of the bucketed table ``name``, one sorted file for each bucket."""
        observation = Observation(f"insert_{table}_{uuid.uuid4().hex[:8]}")
        rows = (self._conformed(table, df).repartition(self.buckets, BUCKET_KEY)
                .observe(observation, F.count(F.lit(1)).alias("rows")))
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{LOAD_COLUMN}` = '{load_id}') "
                       "SELECT * FROM {rows}", rows=rows)
        return {"rows": int(observation.get.get("rows", 0))}

    def _write(self, table: str, df: DataFrame, path: str, mode: str,
               sort_by: list[str] | None = None, by_load: bool = False) -> dict[str, int]:
        observation = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
        loads = [LOAD_COLUMN] if by_load else []
        out = self._conformed(table, df, *loads)
        if sort_by:
            # Range partitioning samples its input in a separate job, so the count is
            # observed after the exchange, where only the write itself passes.
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
        out.write.mode(mode).partitionBy(*loads).parquet(path)
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return {"rows": int(observation.get.get("rows", 0))}

    def replace(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> dict[str, int]:
        """Replace all rows with ``df`` in a new generation, then switch to it."""
        return self.reload(table, df, validate=None, sort_by=sort_by)["written"]

    def reload(self, table: str, df: DataFrame,
               validate: Callable[[DataFrame], list[str]] | None = None,
               sort_by: list[str] | None = None) -> dict:
        """Write a whole new version, validate it, and publish it only if valid.

        With a ``load_id`` column in ``df``, each load gets its own folder.
        ``validate`` gets the new version with its ``load_id`` and returns a list of
        problems; when the list is empty the catalog pointer moves to the new
        version, otherwise the old version stays visible and the new one is left
        unpublished.
        """
        location = self._new_generation(table)
        self._write_empty(table, location)
        if table in BUCKETED_TABLES:
            return self._reload_bucketed(table, df, validate, location)
        if LOAD_COLUMN in df.columns:
            written = self._write(table, df, location, "append", sort_by, by_load=True)
        else:
            written = self._write(table, df, f"{location}/{LOAD_COLUMN}=full", "errorifexists", sort_by)
        schema = T.StructType(self.schema(table).fields + [T.StructField(LOAD_COLUMN, T.StringType())])
        candidate = self.spark.read.schema(schema).parquet(location)
        problems = validate(candidate) if validate else []
        if not problems:
            self._point(table, location)
        return {"published": not problems, "problems": problems, "written": written,
                "location": location}

    def _reload_bucketed(self, table: str, df: DataFrame, validate: Callable[[DataFrame], list[str]] | None,
                         location: str) -> dict:
        """``reload`` of a bucketed table, as one load; a second table holds the new version until it is published."""
        candidate = f"{table}_{uuid.uuid4().hex[:8]}"
        self._create_bucketed(candidate, table, location)
        written = self._insert(candidate, table, df, "full")
        problems = validate(self.spark.table(self.qualified(candidate))) if validate else []
        if not problems:
            self._point(table, location)
        self.spark.sql(f"DROP TABLE {self.qualified(candidate)}")
        return {"published": not problems, "problems": problems, "written": written, "location": location}
