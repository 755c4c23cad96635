"""Jobs that plain SQL can state, checked against their reference SQL on DuckDB."""

import datetime
import os

import duckdb
import pytest

from waiverwire.sources import pages, rosters
from waiverwire.sources.tables import TABLES
from waiverwire.sql import oracle_queries

JOBS = {
    "roster_scan": rosters.roster_scan,
    "player_directory_scan": rosters.player_directory_scan,
    "league_name_lists": rosters.league_name_lists,
    "roster_fallback": rosters.roster_fallback,
    "roster_players": rosters.roster_players,
    "namesake_players": rosters.namesake_players,
    "rosters_by_owner": rosters.rosters_by_owner,
    "league_ownership_rate": rosters.league_ownership_rate,
    "listing_pages": pages.listing_pages,
}


def normal(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return round(value, 12)
    return value


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(normal(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    sql = oracle_queries()[name]
    columns, expected = duck_rows(data_dir, sql)
    df = JOBS[name](spark, data_dir)
    assert df.columns == columns
    got = [tuple(normal(v) for v in row) for row in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_every_reference_sql_is_checked():
    assert set(oracle_queries()) == set(JOBS)
