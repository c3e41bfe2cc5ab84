"""Data checks find planted faults and report passing checks with zero failures.

All rows are made up for the tests.
"""

import datetime as dt

from dugout.config import ModelConfig
from dugout.operators import quality as Q
from dugout.plans.graph import ModelGraph
from tests.rows import hitter, pitcher, raw_df, raw_row

CFG = ModelConfig(as_of=dt.date(2024, 10, 1), built_at=dt.datetime(2024, 10, 1))


def run(spark, rows, checks):
    g = ModelGraph(raw_df(spark, rows), CFG)
    out = Q.run_checks(checks, lambda n: g.raw if n == "roster_loads" else g.model(n)).collect()
    return {(r.model, r.column_name, r.check_name): r.failures for r in out}


def test_every_declared_check_is_reported(spark):
    two_way = hitter(3, season=2023)
    two_way.update({k: v for k, v in pitcher(3, season=2023).items() if k.startswith("PITCHING_")})
    rows = [hitter(1, ab=600), pitcher(2, ip="200.0"), two_way]
    got = run(spark, rows, Q.ALL_CHECKS)
    assert len(Q.ALL_CHECKS) == 69 and len(got) == 69
    assert all(v == 0 for k, v in got.items() if k[1] != "batting_avg_value"), got


def test_planted_faults_are_found(spark):
    rows = [
        raw_row(None, HITTING_AB="10", HITTING_GAMES="3"),              # NULL id
        hitter(1), hitter(1),                                          # repeated key
        hitter(2, season=2019),                                        # season out of range
        hitter(3, avg="1.200"),                                        # rate out of range
        raw_row(4, FIELDING_POSITION="SS", FIELDING_GAMES="200"),      # games out of range
    ]
    got = run(spark, rows, Q.SOURCE_AND_STAGING_CHECKS + Q.INTERMEDIATE_CHECKS + Q.DIMENSION_CHECKS)
    assert got[("roster_loads", "PLAYER_ID", "not_null")] == 1
    assert got[("stage_rosters", "player_id", "not_null")] == 1
    assert got[("stage_rosters", "player_id,team_id,season", "unique_combination")] == 1
    assert got[("stage_rosters", "season", "between")] == 1
    assert got[("stage_rosters", "hitting_avg", "between")] == 1
    assert got[("hitting_seasons", "player_team_season_key", "unique")] == 1
    assert got[("fielding_seasons", "fielding_games", "between")] == 1
    assert got[("team_dimension", "team_id", "unique")] == 0


def test_accepted_values_and_relationships(spark):
    df = spark.createDataFrame([(1, "Starter"), (2, "Opener"), (3, "Opener"), (4, None), (9, "Closer")],
                               "player_id bigint, pitcher_role string")
    parent = spark.createDataFrame([(1,), (2,), (3,), (4,)], "player_id bigint")
    models = {"p": df, "dim": parent}
    checks = [Q.accepted_values("p", "pitcher_role", Q.PITCHER_ROLES),
              Q.relationships("p", "player_id", "dim", "player_id"),
              Q.unique("p", "pitcher_role"), Q.not_null("p", "pitcher_role"), Q.between("p", "player_id", 1, 4)]
    out = {r.check_name: r.failures for r in Q.run_checks(checks, models.__getitem__).collect()}
    assert out == {"accepted_values": 1, "relationships": 1, "unique": 1, "not_null": 1, "between": 1}


def test_audits_count_exact_batches_and_names(spark):
    from dugout.operators import audits as AU

    rows = [raw_row(1, team_id=10, season=2024, TEAM_NAME="Alpha"), raw_row(2, team_id=10, season=2024, TEAM_NAME="ALPHA"),
            raw_row(3, team_id=10, season=2024, TEAM_NAME=" Alpha"), raw_row(3, team_id=10, season=2024, TEAM_NAME=" Alpha"),
            raw_row(4, team_id=11, season=2024, TEAM_NAME=None), raw_row(5, team_id=11, season=2023)]
    raw = raw_df(spark, rows)
    assert AU.audit_batch_count(raw, 10, 2024).first().row_count == 4
    assert AU.audit_batch_count(raw, 99, 2024).first().row_count == 0
    got = {r.team_name: r.player_count for r in AU.audit_latest_season_team_counts(raw, 2024).collect()}
    assert got == {"Alpha": 1, "ALPHA": 1, " Alpha": 2, None: 1}
    assert [(r.season, r.row_count) for r in AU.audit_season_counts(raw).collect()] == [(2023, 1), (2024, 5)]
