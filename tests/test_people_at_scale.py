"""Searches and suggestions make no more rows, and no larger tasks, than they need."""

from folioflow.operators import friends, users


def test_traders_are_listed_only_under_beginnings_as_long_as_searched_ones(spark):
    traders = spark.createDataFrame([(1, "Annabel", "a"), (2, "ann", "b"), (3, "An", "c"), (4, "", "d"), (5, "bo", "e")], "id long, username string, email string")
    searches = spark.createDataFrame([(1, "ANN"), (2, "a_n"), (5, "%"), (3, "annabelle"), (4, None)], "user_id long, prefix string")
    found = users.search_other_users(traders, searches)
    assert sorted((r.user_id, r.match_id) for r in found.collect()) == [(1, 2), (2, 1), (5, 1), (5, 2), (5, 3), (5, 4)]
    assert "sequence(1" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_grow_with_the_pairs_of_common_friends(spark, monkeypatch):
    monkeypatch.setattr(friends, "PAIRS_PER_TASK", 10)
    edges = spark.createDataFrame([("hub", f"u{n:02}", False) for n in range(30)], "req_friend string, rec_friend string, pending boolean")
    traders = spark.createDataFrame([("hub",)] + [(f"u{n:02}",) for n in range(30)], "username string")
    found = friends.friend_suggestions(edges, traders, k=2)
    rows = sorted((r.username, r.rank, r.suggestion, r.n_mutual) for r in found.collect())
    assert rows[:4] == [("u00", 1, "u01", 1), ("u00", 2, "u02", 1), ("u01", 1, "u00", 1), ("u01", 2, "u02", 1)] and len(rows) == 60
    assert ", 93), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()  # 30 * 30 pairs, and one for each user that only the hub knows
