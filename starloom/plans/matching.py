"""Match logged songs to the catalog although their spelling or length differs a little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import upper_key

# Gaps are rounded to 5 decimals, so records may be this much farther apart than the largest gap.
_ROUNDING = 1e-4


def _plain(text: str) -> Column:
    """Without outer spaces, in upper case."""
    return upper_key(F.btrim(F.col(text), F.lit(" ")))


def nearest_song_match(plays: DataFrame, catalog: DataFrame, max_gap: float = 1.0) -> DataFrame:
    """Each distinct (artist, song, length) of ``plays`` with its closest catalog record.

    Artist and title must agree but for case and outer spaces, and lengths
    within ``max_gap`` seconds; the closest record wins, ties by song_id, then
    artist_id. Without one, song_id, artist_id and gap are NULL.

    Lengths are compared by bands as wide as the largest gap: a song meets the
    records of its own band and the two beside it only, however many recordings
    the catalog has of the title.
    """
    width = F.lit(max_gap + _ROUNDING)
    logged = plays.where("artist is not null and song is not null and length is not null").groupBy("artist", "song", "length").agg(
        F.count(F.lit(1)).alias("plays")
    )
    band = F.floor(F.col("duration") / width)
    records = catalog.where("duration is not null").select(
        _plain("artist_name").alias("_artist"), _plain("title").alias("_title"), "duration", "song_id", "artist_id",
        F.explode(F.array(band - 1, band, band + 1)).alias("_band"),
    )
    keyed = logged.select("*", _plain("artist").alias("_artist"), _plain("song").alias("_title"), F.floor(F.col("length") / width).alias("_band"))
    gap = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    met = keyed.join(records, ["_artist", "_title", "_band"], "left").withColumn("gap", gap)
    winner = F.min(F.when(F.col("gap") <= max_gap, F.struct("gap", "song_id", "artist_id"))).alias("_w")
    return met.groupBy("artist", "song", "length", "plays").agg(winner).select(
        "artist", "song", "length", "plays", "_w.song_id", "_w.artist_id", "_w.gap"
    )


# Reference SQL (DuckDB dialect).

NEAREST_SONG_MATCH_SQL = """
WITH p AS (
  SELECT artist, song, length, count(*) AS plays FROM listen_log
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL GROUP BY ALL
), m AS (
  SELECT p.*, c.song_id, c.artist_id, round(abs(c.duration - p.length), 5) AS gap
  FROM p JOIN song_catalog c ON upper(trim(c.artist_name, ' ')) = upper(trim(p.artist, ' ')) AND upper(trim(c.title, ' ')) = upper(trim(p.song, ' '))
  WHERE round(abs(c.duration - p.length), 5) <= 1
  QUALIFY row_number() OVER (PARTITION BY p.artist, p.song, p.length ORDER BY gap, song_id, artist_id) = 1
)
SELECT p.*, m.song_id, m.artist_id, m.gap FROM p LEFT JOIN m USING (artist, song, length)
"""
