"""Samples of rated songs: the same for any partitioning, and good for estimates."""

from pyspark.sql import functions as F

from songbook.operators.samples import weighted_rating_sample


def test_sample_estimates_totals_and_ignores_partitions(spark):
    ratings = spark.range(4000).select(F.col("id").alias("song_id"), F.explode(
        F.sequence(F.lit(0), F.when(F.col("id") == 7, 9000).otherwise(1 + F.pmod(F.xxhash64("id"), F.lit(30))))).alias("user_id"))
    links = spark.range(4000).select(F.pmod("id", F.lit(2)).alias("genre_id"), F.col("id").alias("song_id"))
    links = links.unionByName(links.limit(50)).unionByName(spark.sql("SELECT 5L genre_id, explode(array(3L, 4L, 99999L)) song_id"))
    got = sorted(map(tuple, weighted_rating_sample(ratings, links).collect()))
    again = weighted_rating_sample(ratings.repartition(13), links.repartition(5, "song_id")).collect()
    assert got == sorted(map(tuple, again))
    totals = {r.song_id: r.n for r in ratings.groupBy("song_id").agg(F.count("*").alias("n")).collect()}
    for genre in (0, 1):
        drawn = [row for row in got if row[0] == genre]
        songs = [s for s in range(4000) if s % 2 == genre]
        assert len({row[1] for row in drawn}) == len(drawn) == 1000
        assert all(row[2] == totals[row[1]] <= row[3] for row in drawn)
        whole = sum(totals[s] for s in songs)
        assert abs(sum(row[3] for row in drawn) - whole) < 0.15 * whole
        half = sum(totals[s] for s in songs if s < 2000)
        assert abs(sum(row[3] for row in drawn if row[1] < 2000) - half) < 0.25 * half
    assert (1, 7, 9001, 9001.0) in got
    assert [row[1:] for row in got if row[0] == 5] == [(3, totals[3], float(totals[3])), (4, totals[4], float(totals[4]))]
