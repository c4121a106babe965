"""Groups of songs with the same raters, against peeling song by song."""

from collections import defaultdict
from itertools import combinations

from conftest import read_pandas
from songbook.operators.rating_groups import coordinated_rating_groups
from songbook.plans.nightly import materializer


def _peeled(pairs, min_users=5, min_links=5):
    raters = defaultdict(set)
    for user, song in pairs:
        raters[song].add(user)
    shared = defaultdict(int)
    by_user = defaultdict(list)
    for song, users in raters.items():
        for user in users:
            by_user[user].append(song)
    for songs in by_user.values():
        for a, b in combinations(sorted(songs), 2):
            shared[a, b] += 1
    links = defaultdict(set)
    for (a, b), n in shared.items():
        if n >= min_users and 5 * n >= 2 * (len(raters[a]) + len(raters[b]) - n):
            links[a].add(b)
            links[b].add(a)
    while weak := next((song for song, others in links.items() if len(others) < min_links), None):
        for other in links.pop(weak):
            links[other].discard(weak)
    out, seen = [], set()
    for first in sorted(links):
        if first in seen:
            continue
        group, todo = set(), [first]
        while todo:
            song = todo.pop()
            if song not in group:
                group.add(song)
                todo += links[song]
        seen |= group
        users = sum(len(group.intersection(songs)) >= min_users for songs in by_user.values())
        out += [(song, first, len(links[song]), len(group), users) for song in group]
    return sorted(out)


def test_groups_equal_peeling_song_by_song(spark, odd, tmp_path):
    table = read_pandas(odd, "ratings")
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    got = coordinated_rating_groups(ratings, materializer(spark, str(tmp_path))).collect()
    want = _peeled(set(zip(table.user_id, table.song_id)))
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def test_circles_of_raters_stay_and_single_raters_do_not(spark, tmp_path):
    """Songs 1 to 18 have three circles of raters; songs 30 to 36 share only a few raters with the next."""
    def circle(songs, users):
        return [(u, s) for s in songs for u in users]

    rows = circle(range(1, 7), range(10)) + circle(range(7, 13), range(5, 15)) + circle(range(13, 19), range(10, 20))
    rows += [(100 + 3 * s + u, s) for s in range(30, 37) for u in range(8)]
    given = spark.createDataFrame(rows + rows[:9] + [(None, 1), (1, None)], "user_id bigint, song_id bigint")
    got = coordinated_rating_groups(given, materializer(spark, str(tmp_path / "a"))).collect()
    assert len(got) == 18 and sorted(map(tuple, got)) == _peeled(set(rows))
    none = coordinated_rating_groups(given.limit(0), materializer(spark, str(tmp_path / "b")))
    assert none.count() == 0
