"""The four validating loaders: singles, albums, users and ratings.

Each loader classifies every distinct feed row with one status (the first
matching rule wins), creates missing artists and genres, and returns the new
catalog, the per-row outcomes, the reject set (keys spelled as sent) and the
quarantined malformed rows.  Order between rows comes only from ``seq``;
there is no row loop, so the cost is a handful of shuffles per batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songbook.functions.text import (
    bad_name, bad_name_list, name_key, star_value, strict_date,
)
from songbook.operators.entities import (
    album_keys, few_names, lowest_ids, matched, name_twins, new_names, only_named, resolve_spellings, song_keys, song_spellings,
    with_new_ids,
)
from songbook.operators.keys import distinct_deliveries, feed_seq_range, first_wins, id_block_for, max_ids
from songbook.sources.catalog import Catalog

ACCEPTED, DUPLICATE, MALFORMED, NO_GENRE = "accepted", "duplicate", "malformed", "no_genre"
UNKNOWN_USER, UNKNOWN_SONG, INVALID_RATING = "unknown_user", "unknown_song", "invalid_rating"
RATING_REJECTS = (UNKNOWN_USER, UNKNOWN_SONG, INVALID_RATING, DUPLICATE)


@dataclass
class LoadResult:
    """Outcome of one load.

    ``outcomes`` has one row per distinct seq with its ``status`` (and for
    albums ``n_tracks_added``); ``rejects`` is the reject set; ``quarantine``
    holds malformed rows with all original columns and a ``reason``;
    ``added`` maps table names to the rows this load appends.
    """

    catalog: Catalog
    outcomes: DataFrame
    rejects: DataFrame
    quarantine: DataFrame
    added: dict[str, DataFrame] = field(default_factory=dict)
    steps: dict[str, DataFrame] = field(default_factory=dict)


def _identity(df: DataFrame, name: str) -> DataFrame:
    return df


def _status_join(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Mark rows whose seq won its key (a join on the unique bigint seq)."""
    return rows.join(winners.select("seq", F.lit(True).alias("_win")), "seq", "left")


def _quarantine(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.filter(F.col("status") == MALFORMED).select(*columns, "reason")


# Id slots reserved per feed row for list items (genres of a single, tracks of an
# album); the same in every load, or ids of two loads could meet.
LIST_STRIDE = 1 << 20


def _bases(bases: dict | None, catalog: Catalog, names: tuple[str, ...]) -> dict[str, int]:
    """Largest stored id per table (one job), unless fixed bases are given (incremental loads)."""
    if bases:
        return {n: bases[n] for n in names}
    return max_ids({n: catalog.table(n) for n in names})


def _stride(longest: int) -> int:
    if longest >= LIST_STRIDE:
        raise OverflowError(f"a list of {longest} items exceeds the {LIST_STRIDE} ids of a feed row")
    return LIST_STRIDE


def _upsert(catalog_table: DataFrame, names: DataFrame, name_col: str, exact: bool,
            base: int, seq_range, stride: int = 1, few: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(new rows with ids, full table) for a get-or-create of ``names``, whose keys ``few`` may hold as ``ak``."""
    new = with_new_ids(new_names(names, only_named(catalog_table, name_col, exact, few, "ak"), name_col, exact),
                       id_block_for(base, seq_range, stride))
    table = catalog_table.unionByName(new.select("id", F.col("name").alias(name_col)))
    return new, table


# --------------------------------------------------------------------------- singles

SINGLE_COLUMNS = ["seq", "title", "genres", "artist", "release_date", "loaded_at"]


def classify_singles(feed: DataFrame) -> DataFrame:
    """Rows with ``date`` and the row-local part of the status (malformed / no_genre)."""
    f = distinct_deliveries(feed).withColumn("date", strict_date("release_date"))
    reason = (F.when(bad_name("title", 200), "title").when(bad_name("artist", 100), "artist")
              .when(bad_name_list("genres", 50), "genres")
              .when(F.col("date").isNull(), "release_date"))
    f = f.withColumn("reason", reason)
    return f.withColumn("_pre", F.when(F.col("reason").isNotNull(), MALFORMED)
                        .when(F.size("genres") == 0, NO_GENRE))


def load_singles(catalog: Catalog, feed: DataFrame, stage=_identity, bases: dict | None = None) -> LoadResult:
    """Merge a single feed: statuses accepted, duplicate, no_genre or malformed.

    Rows that are not malformed create their missing artists and genres (first
    spelling by seq, then list position).  A duplicate is a title the artist
    already has, stored or accepted at a lower seq; a no_genre row claims
    nothing.  Accepted rows add a single and one link per distinct genre.
    """
    exact = catalog.exact_names
    f = stage(classify_singles(feed), "singles_classified")
    ok = f.filter(F.col("reason").isNull())

    rng = feed_seq_range(feed, "genres")
    base = _bases(bases, catalog, ("artists", "genres", "songs"))
    few = few_names(feed, {"artist": "ak", "title": "tk"}, exact)
    new_artists, artists = _upsert(
        catalog.artists, ok.select(F.col("artist").alias("name"), "seq", F.lit(0).alias("pos")),
        "name", exact, base["artists"], rng, few=few)
    genre_names = ok.select("seq", F.posexplode("genres").alias("pos", "name"))
    new_genres, genres = _upsert(catalog.genres, genre_names, "name", exact, base["genres"], rng,
                                 _stride(rng[2]))

    cand = f.filter(F.col("_pre").isNull()).select("seq", "artist", "title")
    claimed = song_keys(catalog.artists, catalog.songs, exact, few).select("ak", "tk")
    winners = first_wins(cand, {"ak": name_key("artist", exact), "tk": name_key("title", exact)},
                         ["seq"], claimed)
    classified = _status_join(f, winners).withColumn(
        "status", F.coalesce(F.col("_pre"), F.when(F.col("_win"), ACCEPTED).otherwise(DUPLICATE)))
    classified = stage(classified.drop("_win", "_pre"), "singles_status")

    accepted = classified.filter(F.col("status") == ACCEPTED)
    artist_ids = lowest_ids(only_named(artists, "name", exact, few, "ak"), "name", exact, "ak", "artist_id")
    block = id_block_for(base["songs"], rng)
    new_songs = (resolve_spellings(accepted, ["artist"], artist_ids, {"artist": "ak"}, exact, "artist_id")
                 .select(block.id("seq").alias("id"), "title", "artist_id",
                         F.lit(None).cast("bigint").alias("album_id"),
                         F.col("date").alias("release_date"), "seq"))
    genre_ids = lowest_ids(genres, "name", exact, "gk", "genre_id")
    exploded = accepted.select(block.id("seq").alias("song_id"), "seq", F.explode("genres").alias("g"))
    links = (resolve_spellings(exploded, ["g"], genre_ids, {"g": "gk"}, exact, "genre_id")
             .select("song_id", "genre_id", "seq").distinct())

    rejects = (classified.filter(F.col("status") == DUPLICATE).select("title", "artist").distinct())
    new_cat = catalog.with_tables(
        artists=artists, genres=genres,
        songs=catalog.songs.unionByName(new_songs.drop("seq")),
        song_genres=catalog.song_genres.unionByName(links.drop("seq")),
    )
    genre_names_by_id = genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre"))
    return LoadResult(
        catalog=new_cat,
        outcomes=classified.select("seq", "status", "reason", "title", "artist"),
        rejects=rejects,
        quarantine=_quarantine(classified, SINGLE_COLUMNS),
        added={"artists": new_artists.select("id", "name"), "genres": new_genres.select("id", "name"),
               "songs": new_songs.drop("seq"), "song_genres": links.drop("seq")},
        steps={"new_artists": new_artists, "new_genres": new_genres,
               "links": links.join(genre_names_by_id, "genre_id").select("seq", "genre")},
    )


# --------------------------------------------------------------------------- albums

ALBUM_COLUMNS = ["seq", "title", "genre", "artist", "release_date", "songs", "loaded_at"]


def classify_albums(feed: DataFrame) -> DataFrame:
    f = distinct_deliveries(feed).withColumn("date", strict_date("release_date"))
    reason = (F.when(bad_name("title", 150), "title").when(bad_name("artist", 100), "artist")
              .when(bad_name("genre", 50), "genre").when(bad_name_list("songs", 200), "songs")
              .when(F.col("date").isNull(), "release_date"))
    return f.withColumn("reason", reason)


def load_albums(catalog: Catalog, feed: DataFrame, stage=_identity, bases: dict | None = None) -> LoadResult:
    """Merge an album feed: statuses accepted, duplicate or malformed.

    Rows that are not malformed create their artist and genre.  An album title
    the artist already has (stored or accepted at a lower seq) is a duplicate.
    An accepted album adds one track per listed title in order, skipping titles
    the artist already has (stored, on an earlier accepted album, or earlier in
    the list); kept tracks carry the album genre and a null date.
    """
    exact = catalog.exact_names
    f = stage(classify_albums(feed), "albums_classified")
    ok = f.filter(F.col("reason").isNull())

    rng = feed_seq_range(feed, "songs")
    base = _bases(bases, catalog, ("artists", "genres", "albums", "songs"))
    few = few_names(feed, {"artist": "ak", "title": "nk"}, exact)
    few_titles = few_names(feed.select("artist", F.explode("songs").alias("title")), {"artist": "ak", "title": "tk"}, exact)
    new_artists, artists = _upsert(
        catalog.artists, ok.select(F.col("artist").alias("name"), "seq", F.lit(0).alias("pos")),
        "name", exact, base["artists"], rng, few=few)
    new_genres, genres = _upsert(
        catalog.genres, ok.select(F.col("genre").alias("name"), "seq", F.lit(0).alias("pos")),
        "name", exact, base["genres"], rng)

    cand = ok.select("seq", "artist", "title")
    winners = first_wins(cand, {"ak": name_key("artist", exact), "nk": name_key("title", exact)}, ["seq"],
                         album_keys(catalog.artists, catalog.albums, exact, few))
    status = _status_join(f, winners).withColumn(
        "status", F.when(F.col("reason").isNotNull(), MALFORMED)
        .when(F.col("_win"), ACCEPTED).otherwise(DUPLICATE)).drop("_win")

    accepted = status.filter(F.col("status") == ACCEPTED)
    artist_ids = lowest_ids(only_named(artists, "name", exact, few, "ak"), "name", exact, "ak", "artist_id")
    genre_ids = lowest_ids(genres, "name", exact, "gk", "genre_id")
    album_block = id_block_for(base["albums"], rng)
    with_artist = resolve_spellings(accepted, ["artist"], artist_ids, {"artist": "ak"}, exact, "artist_id")
    new_albums = (resolve_spellings(with_artist, ["genre"], genre_ids, {"genre": "gk"}, exact, "genre_id")
                  .select(album_block.id("seq").alias("id"), F.col("title").alias("name"), "artist_id",
                          F.col("date").alias("release_date"), "genre_id", "seq", "artist", "songs"))
    new_albums = stage(new_albums, "albums_accepted")

    tracks = new_albums.select("seq", "artist", "artist_id", F.col("id").alias("album_id"), "genre_id",
                               F.posexplode("songs").alias("pos", "title"))
    claimed = song_keys(catalog.artists, catalog.songs, exact, few_titles).select("ak", "tk")
    kept_keys = first_wins(tracks.select("seq", "pos", "artist", "title"),
                           {"ak": name_key("artist", exact), "tk": name_key("title", exact)},
                           ["seq", "pos"], claimed)
    song_block = id_block_for(base["songs"], rng, _stride(rng[2]))
    kept = (tracks.join(kept_keys, ["seq", "pos"], "left_semi")
            .withColumn("id", song_block.id("seq", "pos")))
    kept = stage(kept, "albums_tracks")
    new_songs = kept.select("id", "title", "artist_id", "album_id",
                            F.lit(None).cast("date").alias("release_date"))
    links = kept.select(F.col("id").alias("song_id"), "genre_id")

    n_added = kept.groupBy("seq").agg(F.count(F.lit(1)).alias("n_tracks_added"))
    outcomes = (status.join(n_added, "seq", "left")
                .withColumn("n_tracks_added", F.coalesce("n_tracks_added", F.lit(0)).cast("bigint")))
    rejects = status.filter(F.col("status") == DUPLICATE).select("title", "artist").distinct()
    new_cat = catalog.with_tables(
        artists=artists, genres=genres,
        albums=catalog.albums.unionByName(new_albums.select("id", "name", "artist_id", "release_date",
                                                            "genre_id")),
        songs=catalog.songs.unionByName(new_songs),
        song_genres=catalog.song_genres.unionByName(links),
    )
    return LoadResult(
        catalog=new_cat,
        outcomes=outcomes.select("seq", "status", "n_tracks_added", "reason", "title", "artist"),
        rejects=rejects,
        quarantine=_quarantine(status, ALBUM_COLUMNS),
        added={"artists": new_artists.select("id", "name"), "genres": new_genres.select("id", "name"),
               "albums": new_albums.select("id", "name", "artist_id", "release_date", "genre_id"),
               "songs": new_songs, "song_genres": links},
        steps={"tracks": kept.select("seq", (F.col("pos") + 1).cast("int").alias("position"), "title"),
               "listed": tracks.select("seq", name_key("title", exact).alias("tk"))},
    )


def album_completeness(result: LoadResult) -> DataFrame:
    """Per album accepted by ``result``, a load of albums: the titles listed, and how many of them were kept, were
    repeats within the list, or collided with a song the artist already had."""
    different = (result.steps["listed"].groupBy("seq", "tk").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("seq").agg(F.sum("n").alias("n_listed"), F.count(F.lit(1)).alias("n_titles")))
    albums = result.outcomes.where(F.col("status") == ACCEPTED).join(different, "seq", "left").fillna(0, ["n_listed", "n_titles"])
    return albums.select("seq", "title", "artist", "n_listed", F.col("n_tracks_added").alias("n_kept"),
                         (F.col("n_listed") - F.col("n_titles")).alias("n_repeated"),
                         (F.col("n_titles") - F.col("n_tracks_added")).alias("n_collided"))


# --------------------------------------------------------------------------- users

USER_COLUMNS = ["seq", "username", "loaded_at"]


def classify_users(catalog: Catalog, feed: DataFrame) -> DataFrame:
    exact = catalog.exact_names
    f = distinct_deliveries(feed).withColumn(
        "reason", F.when(bad_name("username", 50), "username"))
    cand = f.filter(F.col("reason").isNull()).select("seq", "username")
    claimed = catalog.users.select(name_key("username", exact).alias("uk"))
    winners = first_wins(cand, {"uk": name_key("username", exact)}, ["seq"], claimed)
    return _status_join(f, winners).withColumn(
        "status", F.when(F.col("reason").isNotNull(), MALFORMED)
        .when(F.col("_win"), ACCEPTED).otherwise(DUPLICATE)).drop("_win")


def load_users(catalog: Catalog, feed: DataFrame, stage=_identity, bases: dict | None = None) -> LoadResult:
    """Merge a user feed: a name equal to a stored or earlier accepted one is a duplicate."""
    status = stage(classify_users(catalog, feed), "users_status")
    block = id_block_for(_bases(bases, catalog, ("users",))["users"], feed_seq_range(feed))
    new_users = status.filter(F.col("status") == ACCEPTED).select(block.id("seq").alias("id"), "username")
    return LoadResult(
        catalog=catalog.with_tables(users=catalog.users.unionByName(new_users)),
        outcomes=status.select("seq", "status", "reason", "username"),
        rejects=status.filter(F.col("status") == DUPLICATE).select("username").distinct(),
        quarantine=_quarantine(status, USER_COLUMNS),
        added={"users": new_users},
    )


# --------------------------------------------------------------------------- ratings

RATING_COLUMNS = ["seq", "username", "artist", "title", "stars", "rating_date", "loaded_at"]


def _rating_ids(catalog: Catalog, feed: DataFrame, *kept: str) -> DataFrame:
    """``seq, user_id, song_id`` and the ``kept`` columns, one row per seq: lowest matching ids, or null.

    Rows look up their user and their song apart, each with only the names that
    it takes, and meet again by ``seq`` in one aggregation of numbers, which also
    drops replays.  That needs no sorting, so ``kept`` columns must be of fixed
    width.  The hot single makes its lookup skewed; adaptive execution splits that
    partition.  Next to a small feed, stored names that it doesn't mention are
    dropped where they are read.
    """
    exact = catalog.exact_names
    few = few_names(feed, {"username": "uk", "artist": "ak", "title": "tk"}, exact)
    users = only_named(catalog.users, "username", exact, few, "uk").groupBy("username").agg(F.min("id").alias("user_id"))
    songs = song_spellings(catalog.artists, catalog.songs, exact, few)
    twins = None
    if few is None and not exact:
        sent = feed.select(F.explode(F.array("username", "artist", "title")))
        twins = name_twins(sent, catalog.users.select("username"), catalog.artists.select("name"), catalog.songs.select("title"))
    by_user = matched(feed.select("seq", "username"), users, {"username": "username"}, exact, "inner", twins)
    by_song = matched(feed.select("seq", "artist", "title", *kept), songs, {"artist": "name", "title": "title"}, exact, "left", twins)
    found = by_song.select("seq", "song_id", *kept).unionByName(by_user.select("seq", "user_id"), allowMissingColumns=True)
    return found.groupBy("seq").agg(*[F.min(c).alias(c) for c in ("user_id", "song_id", *kept)])


def resolve_rating_keys(catalog: Catalog, feed: DataFrame) -> DataFrame:
    """Feed rows (one per seq) with ``user_id`` and ``song_id``: lowest matching ids, or null."""
    return distinct_deliveries(feed).join(_rating_ids(catalog, feed), "seq")


def own_status() -> Column:
    """The status that a row from :func:`precheck_ratings` has by itself: unknown_user, unknown_song, invalid_rating
    or malformed; null if none."""
    return (F.when(F.col("user_id").isNull(), UNKNOWN_USER)
            .when(F.col("song_id").isNull(), UNKNOWN_SONG)
            .when(F.col("rating").isNull(), INVALID_RATING)
            .when(F.col("date").isNull(), MALFORMED))


def precheck_ratings(catalog: Catalog, feed: DataFrame, *kept: str) -> DataFrame:
    """``seq, user_id, song_id, rating, date`` and the ``kept`` columns, one row per seq; what is not valid is null."""
    f = feed.withColumn("rating", star_value("stars")).withColumn("date", strict_date("rating_date"))
    return _rating_ids(catalog, f, "rating", "date", *kept)


def classify_ratings(catalog: Catalog, feed: DataFrame, claimed: DataFrame | None = None,
                     stage=_identity) -> DataFrame:
    """Every distinct seq with its status, names, ids, parsed ``rating`` and ``date``.

    Names meet the rows again only when these are settled.  The other texts as
    sent are null unless the row's date is invalid, since only malformed rows keep them.
    """
    f = stage(precheck_ratings(catalog, feed), "ratings_resolved")
    cand = f.filter(own_status().isNull()).select("user_id", "song_id", "seq")
    stored = catalog.ratings.select("user_id", "song_id") if claimed is None else claimed
    winners = first_wins(cand, {"user_id": F.col("user_id"), "song_id": F.col("song_id")}, ["seq"], stored)
    names = ["seq", "username", "artist", "title"]
    no_date = strict_date("rating_date").isNull()
    sent = feed.select(*names, *[F.when(no_date, F.col(c)).alias(c) for c in RATING_COLUMNS if c not in names])
    out = _status_join(f, winners).withColumn(
        "status", F.coalesce(own_status(), F.when(F.col("_win"), ACCEPTED).otherwise(DUPLICATE)))
    # replays are equal in every column, so they are dropped by hashing; by seq alone, texts would be sorted
    return (out.drop("_win").join(sent, "seq").distinct()
            .withColumn("reason", F.when(F.col("status") == MALFORMED, "rating_date")))


def load_ratings(catalog: Catalog, feed: DataFrame, stage=_identity, bases: dict | None = None) -> LoadResult:
    """Merge a rating feed: unknown_user, unknown_song, invalid_rating, malformed,
    duplicate or accepted, in that order of precedence.  Users, artists and
    songs are never created here; a repeat never replaces the first score."""
    status = stage(classify_ratings(catalog, feed, stage=stage), "ratings_status")
    new = (status.filter(F.col("status") == ACCEPTED)
           .select("user_id", "song_id", F.col("rating").cast("tinyint").alias("rating"),
                   F.col("date").alias("rating_date"), "seq"))
    rejects = (status.filter(F.col("status").isin(*RATING_REJECTS))
               .select("username", "artist", "title").distinct())
    return LoadResult(
        catalog=catalog.with_tables(ratings=catalog.ratings.unionByName(new.drop("seq"))),
        outcomes=status.select("seq", "status", "reason", "username", "artist", "title"),
        rejects=rejects,
        quarantine=_quarantine(status, RATING_COLUMNS),
        added={"ratings": new.drop("seq")},
        steps={"new_ratings": new},
    )


# Reference SQL (DuckDB dialect) stating the load rules set-wise over the raw tables.
# Names compare through lower(strip_accents(...)); the first eligible row of each
# key wins when no stored row holds the key.
_K = "lower(strip_accents({c}))"
_DATE_OK = ("(regexp_full_match(coalesce({c}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")
_STARS = ("CASE WHEN regexp_full_match(trim(stars, ' '), '[+]?0*[1-5]') "
          "THEN CAST(right(trim(stars, ' '), 1) AS INTEGER) END")

SINGLES_STATUS_CTE = f"""
sf AS (SELECT DISTINCT seq, title, genres, artist, release_date, loaded_at FROM single_feed),
sc AS (SELECT *, CASE
         WHEN title IS NULL OR length(title) > 200 THEN 'title'
         WHEN artist IS NULL OR length(artist) > 100 THEN 'artist'
         WHEN genres IS NULL OR len(list_filter(genres, lambda g: g IS NULL OR length(g) > 50)) > 0 THEN 'genres'
         WHEN NOT {_DATE_OK.format(c='release_date')} THEN 'release_date' END AS reason FROM sf),
sp AS (SELECT *, CASE WHEN reason IS NOT NULL THEN 'malformed' WHEN len(genres) = 0 THEN 'no_genre' END AS pre FROM sc),
s_stored AS (SELECT DISTINCT {_K.format(c='a.name')} AS ak, {_K.format(c='s.title')} AS tk
             FROM songs s JOIN artists a ON a.id = s.artist_id),
s_cand AS (SELECT seq, {_K.format(c='artist')} AS ak, {_K.format(c='title')} AS tk FROM sp WHERE pre IS NULL),
s_win AS (SELECT min(c.seq) AS seq FROM s_cand c LEFT JOIN s_stored x ON x.ak = c.ak AND x.tk = c.tk
          WHERE x.ak IS NULL GROUP BY c.ak, c.tk),
singles AS (SELECT sp.*, coalesce(pre, CASE WHEN seq IN (SELECT seq FROM s_win) THEN 'accepted'
                                            ELSE 'duplicate' END) AS status FROM sp)
"""

ALBUMS_STATUS_CTE = f"""
af AS (SELECT DISTINCT seq, title, genre, artist, release_date, songs, loaded_at FROM album_feed),
ac AS (SELECT *, CASE
         WHEN title IS NULL OR length(title) > 150 THEN 'title'
         WHEN artist IS NULL OR length(artist) > 100 THEN 'artist'
         WHEN genre IS NULL OR length(genre) > 50 THEN 'genre'
         WHEN songs IS NULL OR len(list_filter(songs, lambda x: x IS NULL OR length(x) > 200)) > 0 THEN 'songs'
         WHEN NOT {_DATE_OK.format(c='release_date')} THEN 'release_date' END AS reason FROM af),
a_stored AS (SELECT DISTINCT {_K.format(c='a.name')} AS ak, {_K.format(c='al.name')} AS nk
             FROM albums al JOIN artists a ON a.id = al.artist_id),
a_cand AS (SELECT seq, {_K.format(c='artist')} AS ak, {_K.format(c='title')} AS nk FROM ac WHERE reason IS NULL),
a_win AS (SELECT min(c.seq) AS seq FROM a_cand c LEFT JOIN a_stored x ON x.ak = c.ak AND x.nk = c.nk
          WHERE x.ak IS NULL GROUP BY c.ak, c.nk),
a_status AS (SELECT ac.*, CASE WHEN reason IS NOT NULL THEN 'malformed'
                               WHEN seq IN (SELECT seq FROM a_win) THEN 'accepted' ELSE 'duplicate' END AS status
             FROM ac),
a_tracks AS (SELECT seq, {_K.format(c='artist')} AS ak, unnest(songs) AS title,
                    unnest(generate_series(1, len(songs))) AS position
             FROM a_status WHERE status = 'accepted'),
t_stored AS (SELECT DISTINCT {_K.format(c='a.name')} AS ak, {_K.format(c='s.title')} AS tk
             FROM songs s JOIN artists a ON a.id = s.artist_id),
t_first AS (SELECT t.ak, {_K.format(c='t.title')} AS tk, min(t.seq * 100000 + t.position) AS o
            FROM a_tracks t LEFT JOIN t_stored x ON x.ak = t.ak AND x.tk = {_K.format(c='t.title')}
            WHERE x.ak IS NULL GROUP BY 1, 2),
kept AS (SELECT t.seq, CAST(t.position AS INTEGER) AS position, t.title FROM a_tracks t
         WHERE t.seq * 100000 + t.position IN (SELECT o FROM t_first)),
albums_out AS (SELECT s.*, CASE WHEN s.status = 'accepted'
                                THEN (SELECT count(*) FROM kept k WHERE k.seq = s.seq) ELSE 0 END AS n_tracks_added
               FROM a_status s)
"""

USERS_STATUS_CTE = f"""
uf AS (SELECT DISTINCT seq, username, loaded_at FROM user_feed),
uc AS (SELECT *, CASE WHEN username IS NULL OR length(username) > 50 THEN 'username' END AS reason FROM uf),
u_stored AS (SELECT DISTINCT {_K.format(c='username')} AS k FROM users),
u_win AS (SELECT min(seq) AS seq FROM uc WHERE reason IS NULL
          AND {_K.format(c='username')} NOT IN (SELECT k FROM u_stored) GROUP BY {_K.format(c='username')}),
users_out AS (SELECT uc.*, CASE WHEN reason IS NOT NULL THEN 'malformed'
                                WHEN seq IN (SELECT seq FROM u_win) THEN 'accepted' ELSE 'duplicate' END AS status
              FROM uc)
"""

RATINGS_STATUS_CTE = f"""
rf AS (SELECT DISTINCT seq, username, artist, title, stars, rating_date, loaded_at FROM rating_feed),
r_users AS (SELECT {_K.format(c='username')} AS k, min(id) AS user_id FROM users GROUP BY 1),
r_songs AS (SELECT {_K.format(c='a.name')} AS ak, {_K.format(c='s.title')} AS tk, min(s.id) AS song_id
            FROM songs s JOIN artists a ON a.id = s.artist_id GROUP BY 1, 2),
rr AS (SELECT f.*, u.user_id, s.song_id, {_STARS} AS v,
              CASE WHEN {_DATE_OK.format(c='rating_date')} THEN CAST(try_strptime(rating_date, '%Y-%m-%d') AS DATE)
              END AS d
       FROM rf f LEFT JOIN r_users u ON u.k = {_K.format(c='f.username')}
       LEFT JOIN r_songs s ON s.ak = {_K.format(c='f.artist')} AND s.tk = {_K.format(c='f.title')}),
rp AS (SELECT *, CASE WHEN user_id IS NULL THEN 'unknown_user' WHEN song_id IS NULL THEN 'unknown_song'
                      WHEN v IS NULL THEN 'invalid_rating' WHEN d IS NULL THEN 'malformed' END AS pre FROM rr),
r_win AS (SELECT min(p.seq) AS seq FROM rp p LEFT JOIN (SELECT DISTINCT user_id, song_id FROM ratings) x
          ON x.user_id = p.user_id AND x.song_id = p.song_id
          WHERE p.pre IS NULL AND x.user_id IS NULL GROUP BY p.user_id, p.song_id),
ratings_out AS (SELECT rp.*, coalesce(pre, CASE WHEN seq IN (SELECT seq FROM r_win) THEN 'accepted'
                                                ELSE 'duplicate' END) AS status FROM rp)
"""

LOAD_SINGLES_SQL = f"WITH {SINGLES_STATUS_CTE} SELECT seq, status FROM singles"
SINGLE_REJECTS_SQL = f"WITH {SINGLES_STATUS_CTE} SELECT DISTINCT title, artist FROM singles WHERE status = 'duplicate'"
UPSERT_ARTISTS_SQL = f"""WITH {SINGLES_STATUS_CTE}
SELECT arg_min(artist, seq) AS name, min(seq) AS first_seq FROM sp WHERE reason IS NULL
GROUP BY {_K.format(c='artist')}
HAVING {_K.format(c='artist')} NOT IN (SELECT {_K.format(c='name')} FROM artists)
"""
UPSERT_GENRES_SQL = f"""WITH {SINGLES_STATUS_CTE},
g AS (SELECT seq, unnest(genres) AS name, unnest(generate_series(1, len(genres))) AS pos FROM sp WHERE reason IS NULL)
SELECT arg_min(name, seq * 100000 + pos) AS name, min(seq) AS first_seq FROM g
GROUP BY {_K.format(c='name')}
HAVING {_K.format(c='name')} NOT IN (SELECT {_K.format(c='name')} FROM genres)
"""
LINK_SONG_GENRES_SQL = f"""WITH {SINGLES_STATUS_CTE},
g AS (SELECT seq, unnest(genres) AS name, unnest(generate_series(1, len(genres))) AS pos FROM sp WHERE reason IS NULL),
catalog_names AS (
  SELECT {_K.format(c='name')} AS k, arg_min(name, id) AS name FROM genres GROUP BY 1
  UNION ALL
  SELECT {_K.format(c='name')}, arg_min(name, seq * 100000 + pos) FROM g
  WHERE {_K.format(c='name')} NOT IN (SELECT {_K.format(c='name')} FROM genres) GROUP BY 1)
SELECT DISTINCT s.seq, n.name AS genre
FROM (SELECT seq, unnest(genres) AS name FROM singles WHERE status = 'accepted') s
JOIN catalog_names n ON n.k = {_K.format(c='s.name')}
"""
LOAD_ALBUMS_SQL = f"WITH {ALBUMS_STATUS_CTE} SELECT seq, status, n_tracks_added FROM albums_out"
ALBUM_REJECTS_SQL = f"WITH {ALBUMS_STATUS_CTE} SELECT DISTINCT title, artist FROM a_status WHERE status = 'duplicate'"
EXPAND_ALBUM_TRACKS_SQL = f"WITH {ALBUMS_STATUS_CTE} SELECT seq, position, title FROM kept"
LOAD_USERS_SQL = f"WITH {USERS_STATUS_CTE} SELECT seq, status FROM users_out"
USER_REJECTS_SQL = f"WITH {USERS_STATUS_CTE} SELECT DISTINCT username FROM users_out WHERE status = 'duplicate'"
LOAD_RATINGS_SQL = f"WITH {RATINGS_STATUS_CTE} SELECT seq, status FROM ratings_out"
RATING_REJECTS_SQL = f"""WITH {RATINGS_STATUS_CTE}
SELECT DISTINCT username, artist, title FROM ratings_out
WHERE status IN ('unknown_user', 'unknown_song', 'invalid_rating', 'duplicate')
"""
NEW_RATINGS_SQL = f"""WITH {RATINGS_STATUS_CTE}
SELECT user_id, song_id, CAST(v AS TINYINT) AS rating, d AS rating_date, seq FROM ratings_out WHERE status = 'accepted'
"""
RESOLVE_RATING_KEYS_SQL = f"WITH {RATINGS_STATUS_CTE} SELECT seq, user_id, song_id FROM rr"
LOAD_RATINGS_BY_DAY_SQL = f"""WITH {RATINGS_STATUS_CTE}
SELECT seq, status, CAST(loaded_at AS DATE) AS arrival_day FROM ratings_out
"""
QUARANTINE_MALFORMED_ROWS_SQL = f"""WITH {SINGLES_STATUS_CTE}, {ALBUMS_STATUS_CTE}, {USERS_STATUS_CTE}, {RATINGS_STATUS_CTE}
SELECT 'single_feed' AS feed, seq, reason FROM singles WHERE status = 'malformed'
UNION ALL SELECT 'album_feed', seq, reason FROM a_status WHERE status = 'malformed'
UNION ALL SELECT 'user_feed', seq, reason FROM users_out WHERE status = 'malformed'
UNION ALL SELECT 'rating_feed', seq, 'rating_date' FROM ratings_out WHERE status = 'malformed'
"""
FEED_REJECTS_BY_REASON_SQL = f"""WITH {SINGLES_STATUS_CTE}, {ALBUMS_STATUS_CTE}, {USERS_STATUS_CTE}, {RATINGS_STATUS_CTE}
SELECT 'single_feed' AS feed, status, count(*) AS n_rows FROM singles GROUP BY status
UNION ALL SELECT 'album_feed', status, count(*) FROM a_status GROUP BY status
UNION ALL SELECT 'user_feed', status, count(*) FROM users_out GROUP BY status
UNION ALL SELECT 'rating_feed', status, count(*) FROM ratings_out GROUP BY status
"""
STREAM_SIGNUPS_BY_DAY_SQL = f"""WITH {USERS_STATUS_CTE}
SELECT CAST(loaded_at AS DATE) AS arrival_day, count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE status = 'duplicate') AS n_duplicate,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed
FROM users_out GROUP BY 1
"""

ALBUM_COMPLETENESS_SQL = f"""
WITH {ALBUMS_STATUS_CTE},
listed AS (SELECT *, len(songs) AS n, len(list_distinct(list_transform(songs, lambda x: {_K.format(c='x')}))) AS n_titles
           FROM albums_out WHERE status = 'accepted')
SELECT seq, title, artist, n AS n_listed, n_tracks_added AS n_kept, n - n_titles AS n_repeated,
       n_titles - n_tracks_added AS n_collided FROM listed
"""
