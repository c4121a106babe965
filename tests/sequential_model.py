"""A row-at-a-time model of the load rules, used as the brute-force check.

It walks each feed in seq order with Python dicts, the way a per-row loader
would, so the set-based Spark jobs can be compared with it on small inputs.
Names are keyed by case folding after stripping accents, which agrees with
the catalog collation on the test tables (ASCII letters and accented vowels).
"""

from __future__ import annotations

import datetime
import re
import unicodedata
from functools import lru_cache

import pandas as pd


@lru_cache(maxsize=None)
def key(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in d if not unicodedata.combining(ch)).casefold()


def strict_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def star(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if 1 <= v <= 5 else None


def _rows(df: pd.DataFrame):
    df = df.drop_duplicates("seq").sort_values("seq")
    return [r._asdict() for r in df.itertuples(index=False)]


def _isnull(v):
    return v is None or (isinstance(v, float) and v != v)


def _list(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    return list(v)


class Model:
    def __init__(self, t: dict[str, pd.DataFrame]):
        self.artists = {}  # key -> list of (id, name)
        for r in t["artists"].itertuples():
            self.artists.setdefault(key(r.name), []).append((r.id, r.name))
        self.genres = {}
        for r in t["genres"].itertuples():
            self.genres.setdefault(key(r.name), []).append((r.id, r.name))
        self.users = {}
        for r in t["users"].itertuples():
            self.users.setdefault(key(r.username), []).append((r.id, r.username))
        aname = {r.id: r.name for r in t["artists"].itertuples()}
        self.song_titles = set()  # (artist key, title key)
        self.song_id = {}  # (artist key, title key) -> lowest id
        for r in t["songs"].itertuples():
            if r.artist_id in aname:
                k = (key(aname[r.artist_id]), key(r.title))
                self.song_titles.add(k)
                self.song_id[k] = min(self.song_id.get(k, r.id), r.id)
        self.album_titles = {(key(aname[r.artist_id]), key(r.name))
                             for r in t["albums"].itertuples() if r.artist_id in aname}
        self.rated = {(r.user_id, r.song_id) for r in t["ratings"].itertuples()}
        self.next_id = 10 ** 12

    def _new_id(self):
        self.next_id += 1
        return self.next_id

    def _artist(self, name):
        k = key(name)
        if k not in self.artists:
            self.artists[k] = [(self._new_id(), name)]
            return True
        return False

    def _genre(self, name):
        k = key(name)
        if k not in self.genres:
            self.genres[k] = [(self._new_id(), name)]

    def singles(self, feed):
        out = {}
        for r in _rows(feed):
            g = _list(r["genres"])
            bad = (_isnull(r["title"]) or len(r["title"]) > 200 or _isnull(r["artist"])
                   or len(r["artist"]) > 100 or g is None
                   or any(_isnull(x) or len(x) > 50 for x in g) or strict_date(r["release_date"]) is None)
            if bad:
                out[r["seq"]] = "malformed"
                continue
            self._artist(r["artist"])
            for x in g:
                self._genre(x)
            if not g:
                out[r["seq"]] = "no_genre"
                continue
            k = (key(r["artist"]), key(r["title"]))
            if k in self.song_titles:
                out[r["seq"]] = "duplicate"
                continue
            self.song_titles.add(k)
            self.song_id[k] = self._new_id()
            out[r["seq"]] = "accepted"
        return out

    def albums(self, feed):
        out, tracks = {}, {}
        for r in _rows(feed):
            songs = _list(r["songs"])
            bad = (_isnull(r["title"]) or len(r["title"]) > 150 or _isnull(r["artist"])
                   or len(r["artist"]) > 100 or _isnull(r["genre"]) or len(r["genre"]) > 50
                   or songs is None or any(_isnull(x) or len(x) > 200 for x in songs)
                   or strict_date(r["release_date"]) is None)
            if bad:
                out[r["seq"]] = ("malformed", 0)
                continue
            self._artist(r["artist"])
            self._genre(r["genre"])
            ak = key(r["artist"])
            if (ak, key(r["title"])) in self.album_titles:
                out[r["seq"]] = ("duplicate", 0)
                continue
            self.album_titles.add((ak, key(r["title"])))
            n = 0
            for pos, title in enumerate(songs, start=1):
                k = (ak, key(title))
                if k in self.song_titles:
                    continue
                self.song_titles.add(k)
                self.song_id[k] = self._new_id()
                tracks[(r["seq"], pos)] = title
                n += 1
            out[r["seq"]] = ("accepted", n)
        return out, tracks

    def users_load(self, feed):
        out = {}
        for r in _rows(feed):
            u = r["username"]
            if _isnull(u) or len(u) > 50:
                out[r["seq"]] = "malformed"
            elif key(u) in self.users:
                out[r["seq"]] = "duplicate"
            else:
                self.users[key(u)] = [(self._new_id(), u)]
                out[r["seq"]] = "accepted"
        return out

    def ratings(self, feed):
        out = {}
        for r in _rows(feed):
            u = None if _isnull(r["username"]) else self.users.get(key(r["username"]))
            if not u:
                out[r["seq"]] = "unknown_user"
                continue
            uid = min(i for i, _ in u)
            a, t = r["artist"], r["title"]
            sid = None if _isnull(a) or _isnull(t) else self.song_id.get((key(a), key(t)))
            if sid is None:
                out[r["seq"]] = "unknown_song"
            elif star(None if _isnull(r["stars"]) else r["stars"]) is None:
                out[r["seq"]] = "invalid_rating"
            elif strict_date(None if _isnull(r["rating_date"]) else r["rating_date"]) is None:
                out[r["seq"]] = "malformed"
            elif (uid, sid) in self.rated:
                out[r["seq"]] = "duplicate"
            else:
                self.rated.add((uid, sid))
                out[r["seq"]] = "accepted"
        return out
