"""Reviews of stock lists: reading with access control, posting, editing, deleting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.operators.friends import friends_of
from folioflow.operators.integrity import assign_ids
from folioflow.operators.lists import check_list_access


def list_reviews(pairs: DataFrame, lists: DataFrame, grants: DataFrame, reviews: DataFrame,
                 traders: DataFrame) -> DataFrame:
    """For pairs with access: every review of the list by a known trader, newest first.

    ``rank`` orders a pair's reviews by created_at descending (unknown times
    first), then review_id.
    """
    allowed = check_list_access(pairs, lists, grants).filter("has_access").select("user_id", "list_id")
    authors = traders.select(F.col("id").alias("__author"), F.col("username").alias("reviewer"))
    rev = reviews.select("review_id", F.col("user_id").alias("__author"), "list_id", "content", "created_at").join(
        authors, "__author")
    rows = allowed.join(rev, "list_id")
    w = Window.partitionBy("user_id", "list_id").orderBy(F.col("created_at").desc_nulls_first(), "review_id")
    return rows.select("user_id", "list_id", "review_id", "reviewer", "content", "created_at",
                       F.row_number().over(w).alias("rank"))


def review_feed(reviews: DataFrame, lists: DataFrame, grants: DataFrame, traders: DataFrame, edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest reviews that each user's friends wrote on lists the user may see.

    Nobody can need more than an author's ``k`` newest reviews of public lists, so only those meet the author's friends.
    Reviews of other lists go to the owner and those with a grant. Undated reviews come last.
    """
    names = traders.select("id", "username")
    known = friends_of(edges).where("username != friend").join(names.withColumnRenamed("id", "user_id"), "username")
    known = known.join(names.select(F.col("id").alias("author_id"), F.col("username").alias("friend")), "friend").select("user_id", "author_id", "friend")
    newest = [F.desc_nulls_last("created_at"), F.asc("review_id")]
    public = F.col("visibility").eqNullSafe("public")
    posted = reviews.select("review_id", F.col("user_id").alias("author_id"), "list_id", "created_at").join(lists.select("list_id", "visibility"), "list_id")
    last = F.row_number().over(Window.partitionBy("author_id").orderBy(*newest))
    for_all = posted.where(public).withColumn("last", last).where(F.col("last") <= k).join(known, "author_id")
    invited = grants.select("list_id", "user_id").union(lists.select("list_id", "user_id")).distinct()
    for_some = posted.where(~public).join(invited, "list_id").join(known, ["user_id", "author_id"])
    columns = ["user_id", "review_id", "friend", "list_id", "created_at"]
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*newest))
    feed = for_all.select(columns).union(for_some.select(columns)).withColumn("rank", rank).where(F.col("rank") <= k)
    feed = feed.join(reviews.select("review_id", "content"), "review_id").join(lists.select("list_id", F.col("name").alias("list_name")), "list_id")
    return feed.select("user_id", "rank", "review_id", "friend", "list_id", "list_name", "content", "created_at")


def create_reviews(cmds: DataFrame, lists: DataFrame, grants: DataFrame, reviews: DataFrame,
                   traders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Post reviews ``(seq, ts, user_id, list_id, content)`` in seq order.

    Checks: ``no_access``, ``duplicate_review`` (an existing or earlier
    accepted review of that list by that user), ``user_not_found``. Access and
    user existence depend only on the (user, list) pair, so the first request
    per pair that passes them is the accepted one. Returns outcomes
    ``(seq, status)`` and the reviews table with the new rows.
    """
    access = check_list_access(cmds.select("user_id", "list_id").distinct(), lists, grants)
    known = traders.select(F.col("id").alias("user_id")).distinct().withColumn("__known", F.lit(True))
    had = reviews.select("list_id", "user_id").distinct().withColumn("__had", F.lit(True))
    c = cmds.join(access, ["user_id", "list_id"], "left").join(known, "user_id", "left").join(
        had, ["list_id", "user_id"], "left")
    w = Window.partitionBy("list_id", "user_id").orderBy("seq")
    c = c.withColumn("__rank", F.row_number().over(w))
    status = (
        F.when(~F.coalesce("has_access", F.lit(False)), "no_access")
        .when(F.col("__had") | (F.col("__known") & (F.col("__rank") > 1)), "duplicate_review")
        .when(F.col("__known").isNull(), "user_not_found")
        .otherwise("ok")
    )
    c = c.withColumn("status", status)
    ok = c.filter(F.col("status") == "ok").select(
        "seq", "user_id", "list_id", "content", F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"))
    new = assign_ids(ok, reviews, "review_id").select(*reviews.columns)
    return c.select("seq", "status"), reviews.unionByName(new)


def edit_reviews(cmds: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edits ``(seq, ts, user_id, review_id, content)``: only the author may edit.

    ``not_author`` also covers a missing review. Accepted edits set content and
    edited_at; the last edit by seq wins.
    """
    authors = reviews.select("review_id", F.col("user_id").alias("__author"))
    c = cmds.join(authors, "review_id", "left")
    ok = F.col("__author").isNotNull() & (F.col("user_id") == F.col("__author"))
    c = c.withColumn("status", F.when(ok, "ok").otherwise("not_author"))
    last = c.filter(F.col("status") == "ok").groupBy("review_id").agg(
        F.max_by(F.struct(F.col("content").alias("__c"), F.col("ts").alias("__t")), "seq").alias("__e"))
    new = reviews.join(last, "review_id", "left").select(
        *[
            F.coalesce(F.col("__e.__c"), F.col("content")).alias("content") if n == "content"
            else F.coalesce(F.col("__e.__t"), F.col("edited_at")).alias("edited_at") if n == "edited_at"
            else F.col(n)
            for n in reviews.columns
        ]
    )
    return c.select("seq", "status"), new


def delete_reviews(cmds: DataFrame, reviews: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply deletions ``(seq, user_id, review_id)``: the author or the list's owner may delete.

    ``not_authorized`` covers everyone else, a missing review, a review whose
    list is gone and a review already deleted by an earlier request.
    """
    heads = reviews.select("review_id", F.col("user_id").alias("__author"), "list_id").join(
        lists.select("list_id", F.col("user_id").alias("__owner")), "list_id")
    c = cmds.join(heads, "review_id", "left")
    may = F.col("__owner").isNotNull() & F.col("user_id").isNotNull() & (
        (F.col("user_id") == F.col("__author")) | (F.col("user_id") == F.col("__owner")))
    w = Window.partitionBy("review_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("__n", F.count(F.when(may, 1)).over(w))
    c = c.withColumn("status", F.when(may & (F.col("__n") == 1), "ok").otherwise("not_authorized"))
    gone = c.filter(F.col("status") == "ok").select("review_id")
    return c.select("seq", "status"), reviews.join(gone, "review_id", "left_anti")
