"""The catalog value, typed Parquet reads and atomic snapshot writes.

A snapshot is a folder holding one Parquet folder per catalog table and a
``_manifest`` table written last.  Readers treat a folder without its manifest
as incomplete, so a crashed writer never exposes a half-written catalog.
Writers only ever create new folders; they never replace the one being read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.sources.schemas import CATALOG_SCHEMAS, CATALOG_TABLES, FEED_SCHEMAS, SEED_GENRE

MANIFEST = "_manifest"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds one of another type."""


@dataclass(frozen=True)
class Catalog:
    """Seven catalog tables plus the name-matching setting.

    ``exact_names`` False (the default) matches artist, genre, user, title and
    album names ignoring case and accents; True compares them byte for byte.
    """

    artists: DataFrame
    genres: DataFrame
    users: DataFrame
    albums: DataFrame
    songs: DataFrame
    song_genres: DataFrame
    ratings: DataFrame
    exact_names: bool = field(default=False)
    # Parquet paths each table was read from, when it was read unchanged.
    sources: dict = field(default_factory=dict, compare=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in CATALOG_TABLES}

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """A copy with some tables replaced; replaced tables forget their source paths."""
        kept = {t: p for t, p in self.sources.items() if t not in tables}
        return replace(self, **tables, sources=kept)

    def with_exact_names(self, exact: bool = True) -> "Catalog":
        return replace(self, exact_names=exact)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def table_path(folder: str, name: str) -> str:
    """Tables may be stored as ``name.parquet`` (a file or folder) or plain ``name``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _resolve(spark: SparkSession, folder: str, name: str) -> str | None:
    for candidate in (table_path(folder, name), f"{folder.rstrip('/')}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def _check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"table {name}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"table {name}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """Read one catalog table or feed with its declared schema.

    With ``validate`` the file footer schema is compared with the declared one
    first (a metadata-only read), so a drifted table fails before any job runs.
    """
    declared = CATALOG_SCHEMAS.get(name) or FEED_SCHEMAS[name]
    path = _resolve(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"table {name} not found under {folder}")
    if validate:
        _check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def read_catalog(spark: SparkSession, folder: str, exact_names: bool = False,
                 validate: bool = True) -> Catalog:
    """Open the seven catalog tables of a snapshot, or of a folder of table files."""
    if is_complete_snapshot(spark, folder):
        return read_snapshot(spark, folder, exact_names)
    paths = {t: (_resolve(spark, folder, t),) for t in CATALOG_TABLES}
    return Catalog(
        **{t: read_table(spark, folder, t, validate) for t in CATALOG_TABLES},
        exact_names=exact_names, sources=paths,
    )


def create_catalog(spark: SparkSession, exact_names: bool = False) -> Catalog:
    """An empty catalog seeded with the ``Unknown`` genre (id 1)."""
    empty = {t: spark.createDataFrame([], CATALOG_SCHEMAS[t]) for t in CATALOG_TABLES}
    empty["genres"] = spark.createDataFrame([(1, SEED_GENRE)], CATALOG_SCHEMAS["genres"])
    return Catalog(**empty, exact_names=exact_names)


def clear_catalog(catalog: Catalog) -> Catalog:
    """Every table emptied, the seed genre included; schemas are kept."""
    return catalog.with_tables(**{t: df.limit(0) for t, df in catalog.tables().items()})


def table_counts(catalog: Catalog) -> DataFrame:
    """(table_name, n_rows) for the seven tables, in catalog order."""
    parts = [
        catalog.table(t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows")
        for t in CATALOG_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _typed(name: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMAS[name].fields])


def _manifest_path(spark: SparkSession, folder: str) -> str | None:
    """The first completely written manifest of a snapshot folder, if there is one."""
    root = f"{folder.rstrip('/')}/{MANIFEST}"
    fs, path = _jvm_path(spark, root)
    attempts = sorted(str(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []
    return next((f"{root}/{a}" for a in attempts if path_exists(spark, f"{root}/{a}/_SUCCESS")), None)


def publish_snapshot(spark: SparkSession, folder: str, parts: dict[str, list]) -> None:
    """Write a snapshot whose tables are unions of existing Parquet paths and new rows.

    ``parts`` maps each of the seven tables to a list of items, each either a
    path (reused as is, never copied or changed) or a DataFrame (written into
    the new folder).  The manifest listing every table's paths is written
    last; until then readers see no snapshot, and writing it can be tried again:
    every attempt uses folders of its own.
    """
    if is_complete_snapshot(spark, folder):
        raise FileExistsError(f"{folder} already holds a complete snapshot")
    attempt = uuid.uuid4().hex[:12]
    rows = []
    for name in CATALOG_TABLES:
        for i, item in enumerate(parts[name]):
            if isinstance(item, str):
                rows.append((name, item))
                continue
            path = f"{folder.rstrip('/')}/{name}/{attempt}-{i}"
            _typed(name, item).write.parquet(path)
            rows.append((name, path))
    spark.createDataFrame(rows, "table_name string, path string").coalesce(1) \
        .write.parquet(f"{folder.rstrip('/')}/{MANIFEST}/{attempt}")


def write_catalog(catalog: Catalog, folder: str, reuse_sources: bool = False) -> Catalog:
    """Write all seven tables as a new complete snapshot and return it re-read.

    With ``reuse_sources`` tables still equal to the Parquet data they were
    read from are referenced instead of copied.
    """
    spark = catalog.artists.sparkSession
    parts = {}
    for name, df in catalog.tables().items():
        src = catalog.sources.get(name) if reuse_sources else None
        parts[name] = list(src) if src and all(src) else [df]
    publish_snapshot(spark, folder, parts)
    return read_snapshot(spark, folder, catalog.exact_names)


def is_complete_snapshot(spark: SparkSession, folder: str) -> bool:
    return _manifest_path(spark, folder) is not None


def read_snapshot(spark: SparkSession, folder: str, exact_names: bool = False) -> Catalog:
    """Open a snapshot written by :func:`publish_snapshot`, refusing incomplete ones."""
    if not is_complete_snapshot(spark, folder):
        raise FileNotFoundError(f"{folder} is not a complete snapshot (no {MANIFEST})")
    listing: dict[str, list[str]] = {t: [] for t in CATALOG_TABLES}
    for r in spark.read.parquet(_manifest_path(spark, folder)).collect():
        listing[r["table_name"]].append(r["path"])
    tables = {}
    for name in CATALOG_TABLES:
        declared = CATALOG_SCHEMAS[name]
        paths = listing[name]
        if not paths:
            tables[name] = spark.createDataFrame([], declared)
            continue
        for p in paths:
            _check_schema(name, spark.read.parquet(p).schema, declared)
        tables[name] = spark.read.schema(declared).parquet(*paths)
    return Catalog(**tables, exact_names=exact_names,
                   sources={t: tuple(listing[t]) for t in CATALOG_TABLES})
