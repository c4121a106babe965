"""songbook: a Spark-native music catalog engine.

The catalog is seven normalized tables (artists, genres, users, albums, songs,
song_genres, ratings).  Load jobs merge raw feeds into it with first-wins,
case- and accent-insensitive name matching; analytic, audit, delete, sketch,
graph, learning and streaming jobs read it.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

from songbook.sources.catalog import Catalog, read_catalog, write_catalog

__all__ = ["Catalog", "read_catalog", "write_catalog"]
