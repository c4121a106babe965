"""Get-or-create of named entities and name-to-id resolution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songbook.functions.text import name_key
from songbook.operators.keys import IdBlock, pack_order, scalar, unpack_order
from songbook.session import saved

# Names of a feed that together take up to this many bytes are sent to every task that reads stored names.
SENT_BYTES = 32 << 20
# What a sent name takes beside its letters.
NAME_BYTES = 64
# Printable ASCII.
PLAIN = r"\A[ -~]*\z"


def few_names(feed: DataFrame, keys: dict[str, str], exact: bool) -> DataFrame | None:
    """The match keys of a feed's names, or None if they are too many to send to every task.

    ``keys`` maps name columns to the names of their keys.
    """
    size = scalar(feed, F.sum(F.octet_length(F.concat_ws("", *keys)) + F.lit(NAME_BYTES * len(keys))))
    return feed.select(*[name_key(c, exact).alias(k) for c, k in keys.items()]) if size <= SENT_BYTES else None


def only_named(stored: DataFrame, name_col: str, exact: bool, few: DataFrame | None, key: str) -> DataFrame:
    """Stored rows whose name is a ``key`` of ``few``, found where the rows lie; all rows if ``few`` is None."""
    if few is None:
        return stored
    asked = few.select(F.col(key).alias("_asked"))
    return stored.withColumn("_asked", name_key(name_col, exact)).join(F.broadcast(asked), "_asked", "left_semi").drop("_asked")


def new_names(names: DataFrame, stored: DataFrame, stored_col: str, exact: bool) -> DataFrame:
    """Names of ``names`` (columns name, seq, pos) that match no stored name.

    Names equal under the catalog collation form one group; the group keeps
    the spelling met first in ``(seq, pos)`` order.  Returns name, first_seq,
    first_pos and the match key ``_k``.
    """
    spellings = (names.filter(F.col("name").isNotNull()).groupBy("name")
                 .agg(F.min(pack_order(["seq", "pos"])).alias("_o")))
    firsts = (spellings.groupBy(name_key("name", exact).alias("_k"))
              .agg(F.min(F.struct("_o", "name")).alias("_f")))
    stored_keys = stored.select(name_key(stored_col, exact).alias("_k"))
    return (firsts.join(stored_keys, "_k", "left_anti")
            .select("_k", F.col("_f.name").alias("name"),
                    *unpack_order(F.col("_f._o"), ["first_seq", "first_pos"])))


def with_new_ids(new: DataFrame, block: IdBlock) -> DataFrame:
    """``new`` rows from :func:`new_names` with their deterministic ids."""
    return new.withColumn("id", block.id("first_seq", "first_pos"))


def lowest_ids(table: DataFrame, name_col: str, exact: bool, key: str = "_k",
               id_name: str = "id") -> DataFrame:
    """(match key, lowest id) per group of equal names in ``table``."""
    per_spelling = table.groupBy(name_col).agg(F.min("id").alias("_id"))
    return per_spelling.groupBy(name_key(name_col, exact).alias(key)).agg(F.min("_id").alias(id_name))


def resolve_spellings(rows: DataFrame, cols: list[str], lookup: DataFrame, keys: dict[str, str],
                      exact: bool, out: str) -> DataFrame:
    """``rows`` with ``out`` = the lookup id of their names, or null.

    The distinct spellings of ``cols`` are matched against ``lookup`` (key
    columns named by ``keys`` values, plus ``out``) under the collation, then
    joined back on the raw strings: collation work is done once per spelling
    and the join back is a plain hash join.  Names are matched by hashing, since
    sorting them would collate each one many times.  Null names never match.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    spell = rows.select(*cols).distinct().filter(present)
    keyed = spell.select(*cols, *[name_key(c, exact).alias(keys[c]) for c in cols])
    mapped = keyed.join(lookup.hint("shuffle_hash"), list(keys.values()), "left").select(*cols, out)
    return rows.join(mapped, cols, "left")


def _folded(c: str) -> Column:
    """Printable ASCII in lower case, other text as it is: printable ASCII names are equal ignoring case and accents
    exactly if their lower case is."""
    return F.when(F.col(c).rlike(PLAIN), F.lower(c)).otherwise(F.col(c))


def name_twins(*names: DataFrame) -> DataFrame:
    """``name, twin``: for each name (single column) beyond printable ASCII, the one that stands for all names equal to it.

    A collator works for one thread of a process at a time, so it is asked once
    for each different name here, and never for the rows that hold them.
    """
    pool = reduce(DataFrame.unionAll, names).toDF("name").dropna()
    pool = saved(pool.select(_folded("name").alias("name")).distinct().withColumn("other", ~F.col("name").rlike(PLAIN)), "names")
    asked = pool.where("other").select(F.col("name").alias("asked"), name_key("name").alias("_k"))
    equal = pool.withColumn("_k", name_key("name")).join(asked.hint("shuffle_hash"), "_k")
    return saved(equal.groupBy(F.col("asked").alias("name")).agg(F.min(F.struct("other", F.col("name").alias("twin"))).alias("t"))
                 .select("name", "t.twin"), "name-twins")


def _with_keys(rows: DataFrame, keys: dict[str, str], exact: bool, twins: DataFrame | None) -> DataFrame:
    if exact or twins is None:
        return rows.select("*", *[name_key(c, exact).alias(k) for c, k in keys.items()])
    for c, k in keys.items():
        rows = (rows.withColumn(k, _folded(c)).join(twins.withColumnRenamed("name", k), k, "left")
                .withColumn(k, F.coalesce("twin", k)).drop("twin"))
    return rows


def matched(rows: DataFrame, stored: DataFrame, names: dict[str, str], exact: bool, how: str,
            twins: DataFrame | None = None) -> DataFrame:
    """``rows`` joined with the ``stored`` entries whose names equal theirs; the names themselves are left out.

    ``names`` maps columns of ``rows`` to those of ``stored``.  A row comes once for
    each spelling that matches.  ``twins`` of all these names (see :func:`name_twins`)
    spare comparing the names of every row.  Names are matched by hashing, since
    sorting them would collate each one many times.
    """
    keys = {name: f"_k{i}" for i, name in enumerate(names)}
    lookup = _with_keys(stored, {names[c]: k for c, k in keys.items()}, exact, twins).drop(*names.values())
    return (_with_keys(rows, keys, exact, twins).drop(*names)
            .join(lookup.hint("shuffle_hash"), list(keys.values()), how).drop(*keys.values()))


def song_spellings(artists: DataFrame, songs: DataFrame, exact: bool, few: DataFrame | None = None) -> DataFrame:
    """``name, title, song_id``: the lowest song of every spelling of artist and title; ``few`` as in :func:`song_keys`."""
    artists, songs = only_named(artists, "name", exact, few, "ak"), only_named(songs, "title", exact, few, "tk")
    named = songs.select("id", "artist_id", "title").join(artists.select(F.col("id").alias("artist_id"), "name"), "artist_id")
    return named.groupBy("name", "title").agg(F.min("id").alias("song_id"))


def song_keys(artists: DataFrame, songs: DataFrame, exact: bool, few: DataFrame | None = None) -> DataFrame:
    """(artist key ``ak``, title key ``tk``, song id) of stored songs with a known artist.

    With ``few`` (see :func:`few_names`), only songs whose artist and title it names are looked at.
    """
    artists, songs = only_named(artists, "name", exact, few, "ak"), only_named(songs, "title", exact, few, "tk")
    a = artists.select(F.col("id").alias("_aid"), name_key("name", exact).alias("ak"))
    s = songs.select(F.col("id").alias("song_id"), F.col("artist_id").alias("_aid"),
                     name_key("title", exact).alias("tk"))
    return s.join(a, "_aid").select("ak", "tk", "song_id")


def album_keys(artists: DataFrame, albums: DataFrame, exact: bool, few: DataFrame | None = None) -> DataFrame:
    """(artist key ``ak``, album name key ``nk``) of stored albums with a known artist; ``few`` as in :func:`song_keys`."""
    artists, albums = only_named(artists, "name", exact, few, "ak"), only_named(albums, "name", exact, few, "nk")
    a = artists.select(F.col("id").alias("_aid"), name_key("name", exact).alias("ak"))
    al = albums.select(F.col("artist_id").alias("_aid"), name_key("name", exact).alias("nk"))
    return al.join(a, "_aid").select("ak", "nk")
