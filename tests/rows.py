"""Builders of small raw roster tables for tests.

All names, teams and statistics here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from dugout.sources.raw import RAW_COLUMNS, RAW_SCHEMA

LOAD = dt.datetime(2024, 11, 1, 12, 0, 0)


def raw_row(player_id=1, team_id=10, season=2022, **fields):
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(PLAYER_ID=player_id, TEAM_ID=team_id, SEASON=season, TEAM_NAME=f"Team {team_id}",
               FULL_NAME=f"Player {player_id}", LOADED_TIMESTAMP=LOAD,
               ADDITIONAL_DATA='{"source": "test"}')
    row.update(fields)
    return row


def _s(v):
    return None if v is None else str(v)


def hitter(player_id, team_id=10, season=2022, ab=500, h=150, d2=30, d3=5, hr=25, bb=60, hbp=5, so=100,
           sb=20, cs=5, g=140, avg=".300", obp=".380", slg=".530", ops=".911", **fields):
    stats = dict(HITTING_AB=_s(ab), HITTING_HITS=_s(h), HITTING_DOUBLES=_s(d2), HITTING_TRIPLES=_s(d3),
                 HITTING_HR=_s(hr), HITTING_BB=_s(bb), HITTING_HBP=_s(hbp), HITTING_SO=_s(so), HITTING_SB=_s(sb),
                 HITTING_CS=_s(cs), HITTING_GAMES=_s(g), HITTING_RUNS="80", HITTING_RBI="90", HITTING_IBB="3",
                 HITTING_AVG=avg, HITTING_OBP=obp, HITTING_SLG=slg, HITTING_OPS=ops, POSITION_CODE="RF",
                 POSITION_NAME="Outfielder")
    stats.update(fields)
    return raw_row(player_id, team_id, season, **stats)


def pitcher(player_id, team_id=10, season=2022, g=30, gs=30, ip="180.1", w=15, losses=5, h=150, hr=20, bb=50,
            so=200, sv=0, era="3.00", whip="1.11", **fields):
    stats = dict(PITCHING_GAMES=_s(g), PITCHING_GS=_s(gs), PITCHING_IP=ip, PITCHING_WINS=_s(w),
                 PITCHING_LOSSES=_s(losses), PITCHING_HITS=_s(h), PITCHING_HR=_s(hr), PITCHING_BB=_s(bb),
                 PITCHING_SO=_s(so), PITCHING_SV=_s(sv), PITCHING_ERA=era, PITCHING_WHIP=whip, PITCHING_RUNS="70",
                 PITCHING_ER="60", PITCHING_HOLDS="0", POSITION_CODE="P", POSITION_NAME="Pitcher")
    stats.update(fields)
    return raw_row(player_id, team_id, season, **stats)


def raw_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
