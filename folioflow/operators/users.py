"""Users: registration with two unique keys, exact lookup and prefix search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.functions.columns import ilike_prefix
from folioflow.operators.integrity import assign_ids


def register_users(cmds: DataFrame, users: DataFrame, checkpoint: bool = True) -> tuple[DataFrame, DataFrame]:
    """Register ``(seq, ts, username, email)`` in seq order; reject a taken username or email.

    A rejected request reserves neither value, so the outcome of a request
    depends on which earlier ones were accepted. Rounds decide it exactly:
    among undecided requests, one that comes first for both its username and
    its email (and clashes with no accepted user) is accepted; then every
    undecided request sharing a value with an accepted one is rejected.
    Each round settles at least the earliest undecided request; rounds stop
    when none is left. Each round's state is checkpointed to cut lineage.
    Returns outcomes ``(seq, status, username, email)`` and the new users.
    """
    taken_u = users.select("username").distinct()
    taken_e = users.select("email").distinct()
    base = cmds.select("seq", "ts", "username", "email")
    clash = (
        base.join(taken_u.withColumn("__tu", F.lit(True)), "username", "left")
        .join(taken_e.withColumn("__te", F.lit(True)), "email", "left")
    )
    decided = clash.filter(F.col("__tu") | F.col("__te")).select(
        "seq", "ts", "username", "email", F.lit("duplicate_user").alias("status"))
    pending = clash.filter(F.col("__tu").isNull() & F.col("__te").isNull()).select("seq", "ts", "username", "email")
    while True:
        if checkpoint:
            pending = pending.checkpoint()
            decided = decided.checkpoint()
        if pending.isEmpty():
            break
        first_u = pending.groupBy("username").agg(F.min("seq").alias("seq"))
        first_e = pending.groupBy("email").agg(F.min("seq").alias("seq"))
        accepted = pending.join(first_u, ["seq", "username"], "left_semi").join(first_e, ["seq", "email"], "left_semi").select(
            "seq", "ts", "username", "email")
        acc_u = accepted.select("username").withColumn("__au", F.lit(True))
        acc_e = accepted.select("email").withColumn("__ae", F.lit(True))
        rest = pending.join(accepted.select("seq"), "seq", "left_anti").join(acc_u, "username", "left").join(
            acc_e, "email", "left")
        rejected = rest.filter(F.col("__au") | F.col("__ae")).select(
            "seq", "ts", "username", "email", F.lit("duplicate_user").alias("status"))
        decided = decided.unionByName(accepted.withColumn("status", F.lit("ok"))).unionByName(rejected)
        pending = rest.filter(F.col("__au").isNull() & F.col("__ae").isNull()).select(
            "seq", "ts", "username", "email")
    ok = decided.filter(F.col("status") == "ok").select(
        "seq", "username", "email", F.col("ts").alias("reg_date"))
    new = assign_ids(ok, users, "id").select(*users.columns)
    return decided.select("seq", "status", "username", "email"), users.unionByName(new)


def lookup_users(traders: DataFrame, names: DataFrame) -> DataFrame:
    """Traders whose username equals one of ``names(username)`` exactly (case and spaces count)."""
    return traders.join(names.select("username").distinct(), "username", "left_semi").select(
        "id", "username", "email")


def search_users(traders: DataFrame, prefix: str) -> DataFrame:
    """Case-insensitive username prefix search; ``%`` and ``_`` in the prefix are wildcards."""
    return traders.filter(ilike_prefix(F.col("username"), F.lit(prefix))).select("username", "email")


def search_other_users(traders: DataFrame, searches: DataFrame) -> DataFrame:
    """For ``searches(user_id, prefix)``: other traders whose username starts with the prefix.

    Case-insensitive, with LIKE wildcards. What stands before the first
    wildcard must begin the username, so searches meet traders on exactly
    that: a trader is listed under the beginnings of their name that are as long
    as one that is searched for. Only prefixes that start with a wildcard are
    compared with every trader.
    """
    t = traders.select(F.col("id").alias("match_id"), F.col("username").alias("match_username"))
    s = searches.select("user_id", "prefix", F.regexp_extract(F.lower("prefix"), r"^[^%_]*", 0).alias("__lead"))
    name = F.lower("match_username")
    sizes = s.select(F.length("__lead").alias("__n")).filter("__n > 0").distinct()  # no more than the longest name has letters
    listed = t.crossJoin(F.broadcast(sizes)).filter(F.length(name) >= F.col("__n")).select(
        "match_id", "match_username", F.substring(name, F.lit(1), F.col("__n")).alias("__lead"))
    found = s.filter(F.col("__lead") != "").join(listed, "__lead").unionByName(s.filter(F.col("__lead") == "").crossJoin(t))
    return found.filter(
        ilike_prefix(F.col("match_username"), F.col("prefix")) & (F.col("match_id") != F.col("user_id"))
    ).select("user_id", "match_id", "match_username")
