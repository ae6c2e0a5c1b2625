"""JSON-lines files: reading them with a declared schema, and writing one for each object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str,
               strict: bool = True) -> DataFrame:
    """Read JSON lines at any depth under ``path`` with a declared schema.

    A missing key is NULL.  With ``strict`` a malformed line fails the read instead
    of becoming a row of NULLs.
    """
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.json")
            .json(path))


def write_objects(lines: DataFrame, root: str, object_column: str = "path",
                  order_column: str = "line_no", drop_columns: list[str] | None = None,
                  keep_nulls: bool = False) -> None:
    """Write the lines of each object as one JSON-lines file in its own folder.

    Lines are shuffled by object and sorted by their line number, so each object
    becomes one file whose lines keep their order.
    """
    body_columns = [c for c in lines.columns if c not in (drop_columns or [])]
    out = (lines.withColumn("object", F.col(object_column))
           .repartition("object").sortWithinPartitions("object", order_column)
           .select("object", *body_columns))
    (out.write.mode("errorifexists").partitionBy("object")
     .option("ignoreNullFields", str(not keep_nulls).lower())
     .json(root))
