"""Repair of an exported catalog until it keeps every key and row rule.

Tables are taken parents first.  A table's rows lose what breaks a rule, follow
their references to the rows that survived there, and then merge where they
share a key.  Each table leaves behind a map from its ids to the surviving ones,
so one merge can cause others further down: two spellings of an artist make
their equal albums one, and that makes the albums' tracks meet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.functions.text import name_key
from songbook.operators.integrity import normalize_track_dates, row_checks
from songbook.sources.catalog import Catalog
from songbook.sources.schemas import CATALOG_SCHEMAS, FOREIGN_KEYS, UNIQUE_KEYS

#: Parents before the tables that refer to them.
ORDER = ("artists", "genres", "users", "albums", "songs", "song_genres", "ratings")


@dataclass
class Repair:
    """The repaired catalog, the removed rows of each table with the ``rule`` they broke, and
    ``report``: table_name, n_read, n_removed, n_merged, n_written."""

    catalog: Catalog
    removed: dict[str, DataFrame]
    report: DataFrame


def _one_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of rows with equal ``keys`` the one that is smallest by ``order``, then by all its values."""
    rest = [c for c in rows.columns if c not in order]
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(F.struct(*order, *rest)).alias("_row")) \
        .select(*[f"_row.{c}" for c in rows.columns])


def _merged_ids(rows: DataFrame, keys: list[str], exact: bool) -> DataFrame:
    """``id, kept_id`` of the rows that share a key with a lower id."""
    def key(name: str):
        return name_key(name, exact) if isinstance(rows.schema[name].dataType, T.StringType) else F.col(name)

    keyed = rows.select("id", *[key(k).alias(f"_{k}") for k in keys])
    names = [f"_{k}" for k in keys]
    shared = keyed.groupBy(*names).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(shared, names).where("id <> kept_id").select("id", "kept_id")


def repair_catalog(catalog: Catalog, stage: Callable[[DataFrame, str], DataFrame]) -> Repair:
    """Removes rows that break a rule or refer to nothing, and merges rows that share a key.

    Tracks first lose the release date they must not have.  A row is removed if it
    breaks a rule of the row audit, or refers to a missing or removed row.  Of the
    rest, rows equal on a unique key merge into the lowest id, which keeps its own
    values; of ratings, the earliest dated stays.  ``stage`` writes a step and reads
    it back.
    """
    catalog = normalize_track_dates(catalog)
    tables: dict[str, DataFrame] = {}
    survivors: dict[str, DataFrame] = {}
    removed: dict[str, DataFrame] = {}
    counts = []
    for table in ORDER:
        columns = [f.name for f in CATALOG_SCHEMAS[table].fields]
        rows = catalog.table(table)
        rules = [F.when(broken, F.lit(rule)) for rule, broken in row_checks(table)]
        for child, column, parent in FOREIGN_KEYS:
            if child != table:
                continue
            kept = survivors[parent].select(F.col("id").alias(column), F.col("kept_id").alias(f"_new_{column}"))
            rows = rows.join(kept, column, "left")
            lost = F.col(column).isNotNull() & F.col(f"_new_{column}").isNull()
            rules.append(F.when(lost, F.lit(f"reference:{column}")))
        checked = stage(rows.withColumn("_rule", F.coalesce(*rules)), f"{table}-checked")
        removed[table] = checked.where("_rule is not null").select(*columns, F.col("_rule").alias("rule"))
        good = checked.where("_rule is null").select(
            *[F.col(f"_new_{c}" if f"_new_{c}" in checked.columns else c).alias(c) for c in columns])
        if "id" in columns:
            single = stage(_one_per_key(good, ["id"], ["id"]), f"{table}-by-id")
            natural = next(list(keys) for t, keys in UNIQUE_KEYS if t == table and list(keys) != ["id"])
            moves = stage(_merged_ids(single, natural, catalog.exact_names), f"{table}-merged")
            survivors[table] = single.select("id").join(moves, "id", "left").select("id", F.coalesce("kept_id", "id").alias("kept_id"))
            tables[table] = single.join(moves, "id", "left_anti").select(*columns)
        else:
            keys = next(list(keys) for t, keys in UNIQUE_KEYS if t == table)
            order = ["rating_date"] if table == "ratings" else keys
            tables[table] = _one_per_key(good, keys, order)
        tables[table] = stage(tables[table], table)
        zero = F.lit(0).cast("bigint")
        counts.append(checked.select(F.lit(table).alias("table_name"), F.lit(1).alias("n_read"),
                                     F.col("_rule").isNotNull().cast("bigint").alias("n_removed"), zero.alias("n_written")))
        counts.append(tables[table].select(F.lit(table).alias("table_name"), zero.alias("n_read"), zero.alias("n_removed"),
                                           F.lit(1).alias("n_written")))
    names = catalog.artists.sparkSession.createDataFrame([(t, 0, 0, 0) for t in ORDER], counts[0].schema)  # empty tables, too
    report = (reduce(DataFrame.unionByName, [names, *counts]).groupBy("table_name")
              .agg(*[F.sum(c).alias(c) for c in ("n_read", "n_removed", "n_written")])
              .select("table_name", "n_read", "n_removed",
                      (F.col("n_read") - F.col("n_removed") - F.col("n_written")).alias("n_merged"), "n_written"))
    return Repair(catalog.with_tables(**tables), removed, report)
