"""Who owns the current rosters, without sending their players."""

from datetime import datetime

from waiverwire.sources.rosters import current_owners, current_rosters


def test_owners_are_those_of_the_current_rosters(spark):
    early, late = datetime(2024, 9, 1), datetime(2024, 9, 8)
    rows = [(1, 1, "a", ["1"], early), (1, 1, "b", None, late),
            (1, 2, "c", ["1", "2"], late), (1, 2, "d", ["1"], late),  # fetched together: the longer list counts
            (1, 3, None, ["5"], late), (1, 3, "e", ["4"], late), (1, 3, "e", ["4"], late), (2, 1, None, [], late)]
    rosters = spark.createDataFrame(rows, "league_id long, roster_id long, owner_id string, players array<string>, fetched_at timestamp")
    owners = sorted(map(tuple, current_owners(rosters).collect()), key=str)
    assert owners == [(1, 1, "b"), (1, 2, "c"), (1, 3, "e"), (2, 1, None)]
    assert owners == sorted(map(tuple, current_rosters(rosters).select("league_id", "roster_id", "owner_id").collect()), key=str)
