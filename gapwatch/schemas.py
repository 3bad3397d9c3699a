"""Declared schemas of the inputs.

Inputs are read with these schemas so that extra columns in the stored
tables are ignored and a missing column fails at planning time, before any
output is written.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Library relations as the media centre stores them.  Only the columns the
# audit reads are declared; ``cNN`` names are the library's own.
TVSHOW = StructType([
    StructField("idShow", LongType()),
    StructField("c00", StringType()),   # title
    StructField("c12", StringType()),   # catalog series id, as text
])

SEASONS = StructType([
    StructField("idSeason", LongType()),
    StructField("idShow", LongType()),
    StructField("season", IntegerType()),
])

EPISODEVIEW = StructType([
    StructField("idEpisode", LongType()),
    StructField("idSeason", LongType()),
    StructField("c12", StringType()),   # season number, as text
    StructField("c13", StringType()),   # episode number, as text
])

# The episode view with what is known of each file and how often it was played.
EPISODE_FILES = StructType(EPISODEVIEW.fields + [
    StructField("strFileName", StringType()),
    StructField("playCount", IntegerType()),
    StructField("lastPlayed", TimestampType()),
])

# The episode view with the title of each episode.
EPISODE_TITLES = StructType(EPISODEVIEW.fields + [
    StructField("c00", StringType()),   # episode title
])

# The episode view with the time each file was added.
EPISODEVIEW_STREAM = StructType(EPISODEVIEW.fields + [
    StructField("dateAdded", TimestampType()),
])

CATALOG_EPISODES = StructType([
    StructField("episode_id", LongType()),
    StructField("series_id", LongType()),
    StructField("language", StringType()),
    StructField("season", IntegerType()),
    StructField("episode_number", IntegerType()),
    StructField("absolute_number", IntegerType()),
    StructField("episode_name", StringType()),
    StructField("first_aired", StringType()),
    StructField("last_updated", TimestampType()),
])

CATALOG_SERIES = StructType([
    StructField("series_id", LongType()),
    StructField("language", StringType()),
    StructField("series_name", StringType()),
    StructField("status", StringType()),
    StructField("network", StringType()),
    StructField("first_aired", StringType()),
    StructField("last_updated", TimestampType()),
])

CATALOG_CHANGES = StructType([
    StructField("episode_id", LongType()),
    StructField("series_id", LongType()),
    StructField("language", StringType()),
    StructField("season", IntegerType()),
    StructField("episode_number", IntegerType()),
    StructField("episode_name", StringType()),
    StructField("first_aired", StringType()),
    StructField("op", StringType()),
    StructField("changed_at", TimestampType()),
    StructField("received_at", TimestampType()),
])

# Held episode rows: the library joined down to what the audit needs.
HELD = StructType([
    StructField("title", StringType()),
    StructField("series_id", StringType()),
    StructField("season", StringType()),
    StructField("episode", StringType()),
    StructField("id_show", LongType()),
    StructField("id_season", LongType()),
])

AUDIT_RESULT = StructType([
    StructField("title", StringType()),
    StructField("season", StringType()),
    StructField("local_episodes", LongType()),
    StructField("aired_episodes", LongType()),
    StructField("missing", ArrayType(IntegerType())),
])

REPORT_HEADER = ["Title", "Season (Local/Available)", "Missing"]

__all__ = [
    "TVSHOW", "SEASONS", "EPISODEVIEW", "EPISODE_FILES", "EPISODE_TITLES", "EPISODEVIEW_STREAM", "CATALOG_EPISODES",
    "CATALOG_SERIES", "CATALOG_CHANGES", "HELD", "AUDIT_RESULT", "REPORT_HEADER",
    "BooleanType", "DateType",
]
