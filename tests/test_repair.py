"""Repairs of a catalog: chains of merges on made-up rows, and the audits afterwards on the odd tables."""
from songbook.operators.repair import repair_catalog
from songbook.plans.nightly import materializer
from songbook.session import new_run_folder
from tests.small_catalog import catalog_of, counts, day, rows_of


def repaired(spark, catalog):
    return repair_catalog(catalog, materializer(spark, new_run_folder(spark, "repair-test")))


def test_one_merge_causes_the_next(spark):
    cat = catalog_of(
        spark, artists=[(2, "Iron Lark"), (1, "IRON LÄRK"), (3, None)], genres=[(1, "Unknown"), (2, "unknown")], users=[(1, "ed"), (2, "ED")],
        albums=[(11, "Dawn", 1, day("2000-01-01"), 2), (10, "dawn", 2, day("2001-01-01"), 1), (12, "Lost", 3, day("2001-01-01"), 1)],
        songs=[(20, "Sun", 1, 11, day("2000-01-01")), (21, "SUN", 2, None, day("2002-01-01")), (22, "Moon", 2, 10, None),
               (23, "Rain", 1, 12, None), (24, "Snow", 1, None, None)],
        song_genres=[(20, 1), (21, 2), (22, 2), (23, 1)],
        ratings=[(1, 20, 5, day("2010-01-02")), (2, 21, 1, day("2010-01-01")), (1, 22, 4, day("2010-01-01")), (1, 24, 4, day("2010-01-01"))])
    result = repaired(spark, cat)
    assert rows_of(result.report) == {
        ("artists", 3, 1, 1, 1), ("genres", 2, 0, 1, 1), ("users", 2, 0, 1, 1), ("albums", 3, 1, 1, 1),
        ("songs", 5, 2, 1, 2), ("song_genres", 4, 1, 1, 2), ("ratings", 4, 1, 1, 2)}
    assert rows_of(result.catalog.artists) == {(1, "IRON LÄRK")}
    assert rows_of(result.catalog.albums) == {(10, "dawn", 1, day("2001-01-01"), 1)}
    assert rows_of(result.catalog.songs) == {(20, "Sun", 1, 10, None), (22, "Moon", 1, 10, None)}
    assert rows_of(result.catalog.ratings) == {(1, 20, 1, day("2010-01-01")), (1, 22, 4, day("2010-01-01"))}
    assert rows_of(result.removed["songs"], "id", "rule") == {(23, "reference:album_id"), (24, "single_or_track")}


def test_empty_tables(spark):
    assert {tuple(r)[1:] for r in repaired(spark, catalog_of(spark)).report.collect()} == {(0, 0, 0, 0)}
