"""A feed holds friends' newest reviews on lists that are public, owned or granted."""

import datetime as dt

from folioflow.operators.reviews import review_feed
from folioflow.sources.schemas import SCHEMAS


def test_feed_follows_friendship_and_access(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    traders = table("traders", [(1, "ann", "a@x", None), (2, "bob", "b@x", None), (3, "cyd", "c@x", None)])
    edges = table("friend_edges", [(1, "ann", "bob", False), (2, "bob", "ann", False), (3, "cyd", "bob", False), (4, "ann", "cyd", True), (5, "bob", "bob", False)])
    lists = table("watchlists", [(10, 3, "open", None, "public"), (11, 1, "own", None, "private"), (12, 2, "shared", None, "shared")])
    grants = table("list_grants", [(1, 12, 3), (2, 12, 3), (3, 10, 1)])
    reviews = table("list_reviews", [
        (100, 2, 10, "old", day[0], None), (101, 2, 10, "undated", None, None), (102, 2, 11, "private", day[2], None),
        (103, 2, 12, "granted", day[3], None), (104, 2, 99, "no such list", day[4], None), (105, 3, 10, "by cyd", day[5], None)])

    def feed(k):
        rows = review_feed(reviews, lists, grants, traders, edges, k).collect()
        return {user: [r.review_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == user] for user in (1, 2, 3)}

    assert feed(20) == {1: [102, 100, 101], 2: [105], 3: [103, 100, 101]}
    assert feed(2) == {1: [102, 100], 2: [105], 3: [103, 100]}
    assert feed(1) == {1: [102], 2: [105], 3: [103]}
