"""Landed stats-feed responses: one table per response kind, one row per HTTP response.

Each row keeps the request keys next to the raw ``body`` text, so a malformed
(cut-off) body never loses its keys.  All declared fields are read as text: a
JSON number as ``12``, a string without quotes, an unexpected object or list as
JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

FEEDS = ["team_feed", "roster_feed", "person_feed", "hitting_feed", "pitching_feed", "fielding_feed"]

# request keys of each feed, after response_id and before fetched_at
_KEYS = {
    "team_feed": [("season", T.IntegerType())],
    "roster_feed": [("season", T.IntegerType()), ("team_id", T.LongType())],
    "person_feed": [("season", T.IntegerType()), ("player_id", T.LongType())],
    "hitting_feed": [("season", T.IntegerType()), ("player_id", T.LongType())],
    "pitching_feed": [("season", T.IntegerType()), ("player_id", T.LongType())],
    "fielding_feed": [("season", T.IntegerType()), ("player_id", T.LongType())],
}

# top-level array each response kind carries
PAYLOAD_KEY = {"team_feed": "teams", "roster_feed": "roster", "person_feed": "people",
               "hitting_feed": "stats", "pitching_feed": "stats", "fielding_feed": "stats"}

def feed_schema(feed: str) -> T.StructType:
    fields = [T.StructField("response_id", T.LongType())]
    fields += [T.StructField(n, t) for n, t in _KEYS[feed]]
    fields += [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", _S)]
    return T.StructType(fields)


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one landed feed with its declared schema."""
    return spark.read.schema(feed_schema(feed)).parquet(path)


# column -> where it stands in an element of the payload

TEAM_FIELDS = {"id": "id", "name": "name", "active": "active", "sport": "sport.id"}
ROSTER_FIELDS = {
    "id": "person.id", "full_name": "person.fullName", "jersey_number": "jerseyNumber", "position_code": "position.code",
    "position_name": "position.name", "position_type": "position.type", "position_abbreviation": "position.abbreviation",
    "status_code": "status.code"}
PERSON_FIELDS = {
    "first_name": "firstName", "last_name": "lastName", "full_name": "fullName", "primary_number": "primaryNumber",
    "birth_date": "birthDate", "current_age": "currentAge", "birth_city": "birthCity",
    "birth_state_province": "birthStateProvince", "birth_country": "birthCountry", "height": "height", "weight": "weight",
    "active": "active", "primary_position_code": "primaryPosition.code", "primary_position_name": "primaryPosition.name",
    "primary_position_type": "primaryPosition.type", "primary_position_abbreviation": "primaryPosition.abbreviation",
    "bats": "batSide.code", "throws": "pitchHand.code", "debut_date": "mlbDebutDate", "service_time": "serviceTime",
    "rookie_status": "rookieStatus"}
HITTING_STATS = {
    "hitting_avg": "stat.avg", "hitting_obp": "stat.obp", "hitting_slg": "stat.slg", "hitting_ops": "stat.ops",
    "hitting_games": "stat.gamesPlayed", "hitting_ab": "stat.atBats", "hitting_runs": "stat.runs", "hitting_hits": "stat.hits",
    "hitting_doubles": "stat.doubles", "hitting_triples": "stat.triples", "hitting_hr": "stat.homeRuns",
    "hitting_rbi": "stat.rbi", "hitting_bb": "stat.baseOnBalls", "hitting_so": "stat.strikeOuts",
    "hitting_sb": "stat.stolenBases", "hitting_cs": "stat.caughtStealing", "hitting_hbp": "stat.hitByPitch",
    "hitting_ibb": "stat.intentionalWalks"}
PITCHING_STATS = {
    "pitching_wins": "stat.wins", "pitching_losses": "stat.losses", "pitching_era": "stat.era",
    "pitching_games": "stat.gamesPlayed", "pitching_gs": "stat.gamesStarted", "pitching_cg": "stat.completeGames",
    "pitching_sho": "stat.shutouts", "pitching_sv": "stat.saves", "pitching_holds": "stat.holds",
    "pitching_ip": "stat.inningsPitched", "pitching_hits": "stat.hits", "pitching_runs": "stat.runs",
    "pitching_er": "stat.earnedRuns", "pitching_hr": "stat.homeRuns", "pitching_bb": "stat.baseOnBalls",
    "pitching_so": "stat.strikeOuts", "pitching_whip": "stat.whip", "pitching_avg": "stat.avg",
    "pitching_k9": "stat.strikeoutsPer9Inn"}
FIELDING_STATS = {
    "fielding_position": "stat.position.code", "fielding_games": "stat.games", "fielding_gs": "stat.gamesStarted",
    "fielding_innings": "stat.innings", "fielding_chances": "stat.chances", "fielding_putouts": "stat.putOuts",
    "fielding_assists": "stat.assists", "fielding_errors": "stat.errors", "fielding_doubleplays": "stat.doublePlays",
    "fielding_fieldingpercentage": "stat.fielding"}
