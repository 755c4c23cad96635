"""Distinct owners per player id, on a few made-up rosters."""

from datetime import datetime

from waiverwire.sources.rosters import approx_player_ownership


def test_owners_are_counted_once_on_current_rosters(spark, tmp_path):
    early, late = datetime(2024, 9, 1), datetime(2024, 9, 2)
    rows = [(1, 1, "a", ["10", "11"], early), (1, 1, "a", ["10"], late),
            (2, 1, "a", ["10", "10"], early), (2, 2, "b", ["10", "unknown"], early),
            (2, 3, None, ["12"], early), (2, 4, "c", None, early)]
    spark.createDataFrame(rows, "league_id long, roster_id int, owner_id string, players array<string>, fetched_at timestamp").write.parquet(
        f"{tmp_path}/league_rosters.parquet")
    got = {tuple(r) for r in approx_player_ownership(spark, str(tmp_path)).collect()}
    assert got == {("10", 2), ("unknown", 1)}
