"""Loading the star schemas from staging, and reassembling them."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame

from caseledger.operators.star import (
    US_FACT_KEYS, US_REASSEMBLY, US_STAR, WORLD_FACT_KEYS, WORLD_REASSEMBLY, WORLD_STAR,
    project_dimension, project_fact, reassemble, surrogate_key,
)
from caseledger.plans.together import run_together
from caseledger.plans.warehouse import Warehouse

ROW_COUNT_SCHEMA = "table_name string, row_count bigint"


def _load_star(warehouse: Warehouse, staging: str, star: dict, fact: str, fact_keys: list[str]) -> DataFrame:
    spark = warehouse.spark
    warehouse.create_tables([*star, fact])
    # Number staging once and keep the numbered rows, so that every dimension and
    # the fact read the same keys instead of recomputing them.
    numbered_path = f"{warehouse.root}/_work/{staging}_numbered-{uuid.uuid4().hex[:12]}"
    surrogate_key(warehouse.read(staging)).write.mode("errorifexists").parquet(numbered_path)
    counts = write_star(warehouse, spark.read.parquet(numbered_path), star, fact, fact_keys,
                        f"load-{uuid.uuid4().hex[:16]}")
    return spark.createDataFrame(counts, ROW_COUNT_SCHEMA)


def write_star(warehouse: Warehouse, numbered: DataFrame, star: dict, fact: str, fact_keys: list[str],
               load_id: str) -> list[tuple[str, int]]:
    """Write numbered staging rows to their dimensions and then to the fact, as one load; returns the row counts.

    The fact comes last, because a row counts once the fact has it.
    """
    loads = [partial(warehouse.write_batch, table, project_dimension(numbered, mapping), load_id)
             for table, mapping in star.items()]
    counts = [(table, written["rows"]) for table, written in zip(star, run_together(loads))]
    written = warehouse.write_batch(fact, project_fact(numbered, fact_keys), load_id)
    return [*counts, (fact, written["rows"])]


def load_star_world(warehouse: Warehouse) -> DataFrame:
    """Four world dimensions and the world fact from ``stg_world``; returns row counts."""
    return _load_star(warehouse, "stg_world", WORLD_STAR, "fact_world", WORLD_FACT_KEYS)


def load_star_us(warehouse: Warehouse) -> DataFrame:
    """Three US dimensions and the US fact from ``stg_us``; returns row counts."""
    return _load_star(warehouse, "stg_us", US_STAR, "fact_us", US_FACT_KEYS)


def star_join_world(warehouse: Warehouse) -> DataFrame:
    """The world fact joined to its dimensions on ``serial_id``: staging without new_recov."""
    dims = {t: warehouse.read(t) for t in WORLD_STAR}
    return reassemble(warehouse.read("fact_world"), dims, WORLD_STAR, WORLD_REASSEMBLY)


def star_join_us(warehouse: Warehouse) -> DataFrame:
    """The US fact joined to its dimensions on ``serial_id``: US staging."""
    dims = {t: warehouse.read(t) for t in US_STAR}
    return reassemble(warehouse.read("fact_us"), dims, US_STAR, US_REASSEMBLY)


def dimension(warehouse: Warehouse, table: str) -> DataFrame:
    """A dimension as declared, without the surrogate key."""
    return warehouse.read(table).drop("serial_id")
