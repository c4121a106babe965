"""Declared schemas of the catalog tables and of the four input feeds."""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()

CATALOG_TABLES = ("artists", "genres", "users", "albums", "songs", "song_genres", "ratings")
FEEDS = ("single_feed", "album_feed", "user_feed", "rating_feed")

CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "artists": T.StructType([T.StructField("id", L), T.StructField("name", S)]),
    "genres": T.StructType([T.StructField("id", L), T.StructField("name", S)]),
    "users": T.StructType([T.StructField("id", L), T.StructField("username", S)]),
    "albums": T.StructType([
        T.StructField("id", L), T.StructField("name", S), T.StructField("artist_id", L),
        T.StructField("release_date", D), T.StructField("genre_id", L),
    ]),
    "songs": T.StructType([
        T.StructField("id", L), T.StructField("title", S), T.StructField("artist_id", L),
        T.StructField("album_id", L), T.StructField("release_date", D),
    ]),
    "song_genres": T.StructType([T.StructField("song_id", L), T.StructField("genre_id", L)]),
    "ratings": T.StructType([
        T.StructField("user_id", L), T.StructField("song_id", L),
        T.StructField("rating", T.ByteType()), T.StructField("rating_date", D),
    ]),
}

FEED_SCHEMAS: dict[str, T.StructType] = {
    "single_feed": T.StructType([
        T.StructField("seq", L), T.StructField("title", S),
        T.StructField("genres", T.ArrayType(S)), T.StructField("artist", S),
        T.StructField("release_date", S), T.StructField("loaded_at", T.TimestampType()),
    ]),
    "album_feed": T.StructType([
        T.StructField("seq", L), T.StructField("title", S), T.StructField("genre", S),
        T.StructField("artist", S), T.StructField("release_date", S),
        T.StructField("songs", T.ArrayType(S)), T.StructField("loaded_at", T.TimestampType()),
    ]),
    "user_feed": T.StructType([
        T.StructField("seq", L), T.StructField("username", S),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "rating_feed": T.StructType([
        T.StructField("seq", L), T.StructField("username", S), T.StructField("artist", S),
        T.StructField("title", S), T.StructField("stars", S), T.StructField("rating_date", S),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}

# Longest text each stored name column may hold, in Unicode characters.
MAX_LENGTH = {
    ("artists", "name"): 100,
    ("genres", "name"): 50,
    ("users", "username"): 50,
    ("albums", "name"): 150,
    ("songs", "title"): 200,
}

# Primary and unique keys, as (table, columns); text columns compare by the catalog collation.
UNIQUE_KEYS = (
    ("artists", ("id",)),
    ("artists", ("name",)),
    ("genres", ("id",)),
    ("genres", ("name",)),
    ("users", ("id",)),
    ("users", ("username",)),
    ("albums", ("id",)),
    ("albums", ("name", "artist_id")),
    ("songs", ("id",)),
    ("songs", ("artist_id", "title")),
    ("song_genres", ("song_id", "genre_id")),
    ("ratings", ("user_id", "song_id")),
)

# Foreign keys, as (child table, child column, parent table); the parent column is always id.
FOREIGN_KEYS = (
    ("albums", "artist_id", "artists"),
    ("albums", "genre_id", "genres"),
    ("songs", "artist_id", "artists"),
    ("songs", "album_id", "albums"),
    ("song_genres", "song_id", "songs"),
    ("song_genres", "genre_id", "genres"),
    ("ratings", "user_id", "users"),
    ("ratings", "song_id", "songs"),
)

# Columns that may legally be null; every other catalog column is NOT NULL.
NULLABLE = {("songs", "album_id"), ("songs", "release_date")}

SEED_GENRE = "Unknown"
