"""Adding columns computed from whole texts, in Arrow tasks with bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from caseledger.llm.words import text_slices


#: Rows of an Arrow batch of texts; Spark's own 10,000 long texts can take more memory than a worker has.
BATCH_ROWS = 1000


def bound_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session's Arrow batches bounded to ``BATCH_ROWS`` rows."""
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= BATCH_ROWS:
        conf.set(setting, BATCH_ROWS)
    return docs


def add_text_columns(docs: DataFrame, column: str, compute: Callable[[pa.Array], dict], added: str,
                     keep_text: bool = True, beside: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string), computed by ``compute`` from slices of texts.

    ``compute`` gets an Arrow array of a few megabytes of whole texts and returns an array for
    each added column.  It also gets the same rows of the columns named in ``beside``.  An input column that has
    the name of an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    names = {name.lower() for name in fields.names}
    kept = [field.name for field in docs.schema if field.name.lower() not in names
            and (keep_text or field.name != column)]
    read = bound_batches(docs).select(F.col(f"`{column}`").alias("_text"), *[F.col(f"`{name}`") for name in kept])
    types = {field.name: to_arrow_type(field.dataType) for field in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for first, end in text_slices(texts):
                part = [array.slice(first, end - first) for array in batch.columns[1:]]
                found = compute(texts.slice(first, end - first), *[part[kept.index(name)] for name in beside])
                part += [pa.array(found[name], type=kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(part, names=kept + fields.names)

    return read.mapInArrow(run, StructType([docs.schema[name] for name in kept] + fields.fields))


def fetch_numbers(rows: DataFrame) -> list[np.ndarray]:
    """The number columns of a small table as arrays, without a Python object for each value."""
    table = rows.toArrow()
    return [column.combine_chunks().to_numpy(zero_copy_only=False) if column.num_chunks else np.zeros(0, np.int64)
            for column in table.columns]


def least_count(counts: DataFrame, most: int) -> float:
    """The least count ``n``, to a quarter octave, that at most ``most`` rows reach."""
    return least_of(*fetch_numbers(counts.groupBy(F.floor(F.log2("n") * 4).alias("step")).count()), most)


def least_of(steps: np.ndarray, times: np.ndarray, most: int) -> float:
    """The least count of the lowest quarter octave from which on there are at most ``most`` counts."""
    order = np.argsort(steps)
    above = np.cumsum(times[order][::-1])[::-1]
    fitting = steps[order][above <= most]
    return 2 ** (int(fitting[0]) / 4) if len(fitting) else np.inf


_KINDS = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary()}


def typed_batch(schema: str, *columns) -> pa.RecordBatch:
    """Columns of plain values as a batch with the fields of ``schema``, such as ``part int, keys binary``."""
    names, kinds = zip(*[field.split() for field in schema.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(values, _KINDS[kind]) for values, kind in zip(columns, kinds)],
                                      names=names)
