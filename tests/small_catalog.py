"""Catalogs and feeds written out by hand in a test."""

from __future__ import annotations

import datetime

from songbook.sources.catalog import Catalog, table_counts
from songbook.sources.schemas import CATALOG_SCHEMAS, CATALOG_TABLES, FEED_SCHEMAS

ARRIVAL = datetime.datetime(2026, 3, 1, 12)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def catalog_of(spark, exact_names: bool = False, **tables: list[tuple]) -> Catalog:
    """A catalog of the given rows; tables left out are empty."""
    return Catalog(**{t: spark.createDataFrame(tables.get(t, []), CATALOG_SCHEMAS[t]) for t in CATALOG_TABLES},
                   exact_names=exact_names)


def feed_of(spark, name: str, rows: list[tuple]):
    """A feed of rows without their arrival time; the request order is the order of the rows, from 1."""
    return spark.createDataFrame([(i, *row, ARRIVAL) for i, row in enumerate(rows, 1)], FEED_SCHEMAS[name])


def counts(catalog: Catalog) -> dict[str, int]:
    return {r.table_name: r.n_rows for r in table_counts(catalog).collect()}


def rows_of(df, *columns: str) -> set[tuple]:
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}
