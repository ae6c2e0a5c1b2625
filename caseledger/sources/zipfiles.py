"""Reading the members of ZIP archives in place, on any file system, without unpacking them to disk.

Tasks first read the archives' directories, which lie at their ends, and then one member each.  Both take only the
ranges of an archive that they need.  A compressed member can't be split, so one task reads it as a stream.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from caseledger.session import share_library

LINE_SCHEMA = "archive string, member string, line_no int, line string"

#: Characters of text that are handed to Spark at a time, and tasks that members are dealt to at most.
BATCH_CHARS = 1 << 22
MOST_TASKS = 10_000


def open_archive(uri: str) -> zipfile.ZipFile:
    """The archive at a path or an address (``file:``, ``hdfs:``, ``s3a:``, ``gs:``, ``abfss:``), for reading ranges of it."""
    if re.match(r"file:/(?!/)", uri):
        uri = uri[len("file:"):]
    system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return zipfile.ZipFile(system.open_input_file(path))


def _members(suffix: str, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for uri in batch["uri"]:
            with open_archive(uri) as archive:
                names = [info.filename for info in archive.infolist()
                         if not info.is_dir() and info.filename.endswith(suffix)]
            yield pd.DataFrame({"uri": uri, "member": names}, dtype=object)


def _member_lines(uri: str, member: str, encoding: str) -> Iterator[str]:
    """Lines are separated by a newline character, so text that ends in one has an empty last line."""
    with open_archive(uri) as archive, archive.open(member) as raw:
        ended = True
        for line in io.TextIOWrapper(raw, encoding=encoding, newline="\n"):
            ended = line.endswith("\n")
            yield line[:-1] if ended else line
        if ended:
            yield ""


def _lines(encoding: str, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for uri, member in zip(batch["uri"], batch["member"]):
            name = uri.rstrip("/").rsplit("/", 1)[-1]

            def rows(first: int, lines: list[str]) -> pd.DataFrame:
                return pd.DataFrame({"archive": name, "member": member,
                                     "line_no": range(first, first + len(lines)), "line": lines})

            first, held, chars = 1, [], 0
            for line in _member_lines(uri, member, encoding):
                held.append(line)
                chars += len(line) + 1
                if chars >= BATCH_CHARS:
                    yield rows(first, held)
                    first, held, chars = first + len(held), [], 0
            if held:
                yield rows(first, held)


def read_zip_members(spark: SparkSession, archives: list[str] | DataFrame, member_suffix: str = ".csv",
                     encoding: str = "utf-8") -> DataFrame:
    """``archive, member, line_no, line`` of the members whose names end with ``member_suffix``.

    ``archives`` holds addresses, as a list or as a table with one column.  An archive that can't be read fails the
    job.  An archive that is listed twice is read twice.
    """
    share_library(spark)
    if isinstance(archives, list):
        archives = spark.createDataFrame([(uri,) for uri in archives], "uri string")
    members = (archives.toDF("uri").mapInPandas(lambda batches: _members(member_suffix, batches),
                                                "uri string, member string").checkpoint())
    tasks = min(max(members.count(), 1), MOST_TASKS)
    return members.repartition(tasks).mapInPandas(lambda batches: _lines(encoding, batches), LINE_SCHEMA)
