"""Friend graph: neighbour reads, request listings, cooldowns and the ordered friend-command fold.

Edges are directed ``req_friend -> rec_friend`` with a ``pending`` flag;
accepted edges count in both directions. A friend command touches only the
two edges and two request-log rows of one unordered pair of usernames, so
the pair is an exact partition key for the fold: pair state is tiny and
pairs are many, which spreads the work evenly.
"""

from __future__ import annotations

import datetime as dt

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import utc_wall_clock
from folioflow.operators.integrity import assign_ids
from folioflow.sources.schemas import FRIEND_OPS, NTZ

# The fold runs in Python workers; ship its code with the task instead of
# requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOLDOWN = dt.timedelta(minutes=5)
COOLDOWN_US = 5 * 60 * 1_000_000
EPOCH = "1970-01-01"

OTHERS_PER_BLOCK = 1024  # traders that a user is compared with at a time
PAIRS_PER_TASK = 2_000_000  # users with a common friend that a task pairs, about


def friends_of(edges: DataFrame) -> DataFrame:
    """Distinct ``(username, friend)`` over accepted edges, in both directions."""
    acc = edges.filter(~F.col("pending"))
    return (
        acc.select(F.col("req_friend").alias("username"), F.col("rec_friend").alias("friend"))
        .unionByName(acc.select(F.col("rec_friend").alias("username"), F.col("req_friend").alias("friend")))
        .distinct()
    )


def _ids(traders: DataFrame, name: str, id_name: str) -> DataFrame:
    return traders.select(F.col("username").alias(name), F.col("id").alias(id_name))


def incoming_requests(edges: DataFrame, traders: DataFrame) -> DataFrame:
    """Pending edges into each user, with the requester's id (requester must be a trader)."""
    return edges.filter(F.col("pending")).select(
        F.col("rec_friend").alias("username"), "relation_id", F.col("req_friend").alias("requester")
    ).join(_ids(traders, "requester", "requester_id"), "requester").select(
        "username", "relation_id", "requester", "requester_id")


def outgoing_requests(edges: DataFrame, traders: DataFrame) -> DataFrame:
    """Pending edges out of each user, with the recipient's id (recipient must be a trader)."""
    return edges.filter(F.col("pending")).select(
        F.col("req_friend").alias("username"), "relation_id", F.col("rec_friend").alias("recipient")
    ).join(_ids(traders, "recipient", "recipient_id"), "recipient").select(
        "username", "relation_id", "recipient", "recipient_id")


def friends_page(traders: DataFrame, edges: DataFrame) -> DataFrame:
    """Per trader: number of friends and of incoming and outgoing pending requests."""
    nf = friends_of(edges).groupBy("username").agg(F.count(F.lit(1)).alias("n_friends"))
    ni = incoming_requests(edges, traders).groupBy("username").agg(F.count(F.lit(1)).alias("n_incoming"))
    no = outgoing_requests(edges, traders).groupBy("username").agg(F.count(F.lit(1)).alias("n_outgoing"))
    return (
        traders.select("id", "username")
        .join(nf, "username", "left").join(ni, "username", "left").join(no, "username", "left")
        .select("id", "username", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_friends", "n_incoming", "n_outgoing")])
    )


def non_friends(users: DataFrame, edges: DataFrame, traders: DataFrame) -> DataFrame:
    """For each ``users(username)``: every other trader with no edge to them either way.

    The answer is by definition the set of users times all traders minus the
    edges. Traders are dealt into blocks of bounded size, and a user meets each
    block with the names in it that they are linked with, so the product is
    filtered while it is formed and never shuffled. It comes block by block,
    so that a file repeats few names many times and stores them in little room.
    """
    users = users.select("username").distinct()
    others = traders.select(F.col("username").alias("other")).filter(F.col("other").isNotNull()).distinct()
    blocks = 1 + others.count() // OTHERS_PER_BLOCK
    block = F.pmod(F.xxhash64("other"), F.lit(blocks)).alias("block")
    linked = (
        edges.select(F.col("req_friend").alias("username"), F.col("rec_friend").alias("other"))
        .unionByName(edges.select(F.col("rec_friend").alias("username"), F.col("req_friend").alias("other")))
        .join(others, "other", "left_semi")
        .groupBy("username", block).agg(F.collect_set("other").alias("linked"))
    )
    asked = users.select("username", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    tasks = min(blocks, 8 * traders.sparkSession.sparkContext.defaultParallelism)  # what is shuffled is small, but the product is not
    return (
        asked.join(linked, ["username", "block"], "left").repartition(tasks, "block")
        .join(others.select("other", block).hint("merge"), "block")
        .filter((F.col("other") != F.col("username")) & ~F.coalesce(F.array_contains("linked", F.col("other")), F.lit(False)))
        .select("username", "other")
    )


def friend_cooldown(attempts: DataFrame, log: DataFrame, literal: bool = False) -> DataFrame:
    """Flag send attempts ``(seq, a, b, ts)`` made within five minutes after a rejection or deletion.

    ``literal=False``: the log row (a, b) is REJECTED or DELETED with
    ``updated_at`` later than ``ts - 5 minutes`` (UTC wall clock). With
    ``literal=True`` the rule reads "(a, b) was ever DELETED, or anyone was
    REJECTED in the last five minutes"; "anyone" needs only the newest
    rejection time, a one-row aggregate.
    """
    a = attempts.select("seq", "a", "b", utc_wall_clock(F.col("ts")).alias("__t"))
    pair = log.select(F.col("sender_id").alias("a"), F.col("receiver_id").alias("b"),
                      F.col("status").alias("__s"), F.col("updated_at").alias("__u"))
    j = a.join(pair, ["a", "b"], "left")
    recent = F.col("__u") > (F.col("__t") - F.expr("INTERVAL 5 MINUTES"))
    if not literal:
        flag = F.col("__s").isin("REJECTED", "DELETED") & recent
        return j.groupBy("seq").agg(F.max(F.coalesce(flag, F.lit(False))).alias("in_cooldown"))
    last_rej = F.broadcast(log.filter(F.col("status") == "REJECTED").agg(F.max("updated_at").alias("__r")))
    j = j.crossJoin(last_rej)
    flag = F.coalesce(F.col("__s") == "DELETED", F.lit(False)) | F.coalesce(
        F.col("__r") > (F.col("__t") - F.expr("INTERVAL 5 MINUTES")), F.lit(False))
    return j.groupBy("seq").agg(F.max(flag).alias("in_cooldown"))


def upsert_request_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge entries ``(seq, sender_id, receiver_id, status, ts)`` into the request log.

    One row per ordered pair: the entry with the greatest seq sets status and
    ``updated_at``; existing rows keep id and ``created_at``; new pairs take
    ``created_at`` from their first entry and a new id.
    """
    e = entries.select("seq", "sender_id", "receiver_id", "status", utc_wall_clock(F.col("ts")).alias("__t"))
    per_pair = e.groupBy("sender_id", "receiver_id").agg(
        F.max_by(F.struct(F.col("status").alias("s"), F.col("__t").alias("t")), "seq").alias("__last"),
        F.min_by("__t", "seq").alias("__first_t"),
        F.min("seq").alias("seq"),
    )
    j = log.join(per_pair, ["sender_id", "receiver_id"], "full")
    merged = j.select(
        "request_id", "sender_id", "receiver_id",
        F.coalesce("__last.s", "status").alias("status"),
        F.coalesce("created_at", "__first_t").alias("created_at"),
        F.coalesce("__last.t", "updated_at").alias("updated_at"),
        "seq",
    )
    fresh = assign_ids(merged.filter(F.col("request_id").isNull()).drop("request_id"), log, "request_id")
    return merged.filter(F.col("request_id").isNotNull()).unionByName(fresh).drop("seq")


# ---------------------------------------------------------------------------------------------
# Ordered friend-command fold
# ---------------------------------------------------------------------------------------------

FRIEND_FOLD_SCHEMA = (
    "tag string, seq long, op string, status string, x string, y string, relation_id long, "
    "pending boolean, log_status string, created_us long, updated_us long"
)
_FRIEND_COLUMNS = [f.split()[0] for f in FRIEND_FOLD_SCHEMA.split(", ")]
_K_EDGE, _K_LOG, _K_CMD = 0, 1, 2


def _micros_ntz(col: str):
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast(NTZ), F.col(col))


def _ntz_from_micros(col: str):
    return F.timestamp_add("MICROSECOND", F.col(col), F.lit(EPOCH).cast(NTZ))


def apply_friend_step(edges: dict, logs: dict, seq, op, a, b, t, a_known, b_known) -> str:
    """Apply one friend command to one pair's state and return its status.

    ``edges[(x, y)] = [relation_id, pending, created_seq]`` (absent or None:
    no edge); ``logs[(x, y)] = [request_id, status, created_us, updated_us,
    created_seq]``. ``t`` is the command time in UTC microseconds.
    """
    fwd, rev = edges.get((a, b)), edges.get((b, a))
    if op == "friend_send":
        if rev is not None and rev[1]:
            rev[1] = False
            return "auto_accepted"
        if fwd is not None:
            return "already_exists"
        lr = logs.get((a, b))
        if lr is not None and lr[1] in ("REJECTED", "DELETED") and lr[3] > t - COOLDOWN_US:
            return "cooldown"
        if not (a_known and b_known):
            return "user_not_found"
        edges[(a, b)] = [None, True, seq]
        return "ok"
    if op == "friend_accept":
        if fwd is None:
            return "request_not_found"
        fwd[1] = False
        return "ok"
    if op in ("friend_deny", "friend_withdraw"):
        if fwd is None or not fwd[1]:
            return "request_not_found"
        edges[(a, b)] = None
        if op == "friend_deny":
            _log(logs, a, b, "REJECTED", t, seq)
        return "ok"
    # friend_remove
    if fwd is None and rev is None:
        return "friend_not_found"
    edges[(a, b)] = None
    edges[(b, a)] = None
    _log(logs, a, b, "DELETED", t, seq)
    return "ok"


def _log(logs: dict, x, y, status, t, seq):
    row = logs.get((x, y))
    if row is None:
        logs[(x, y)] = [None, status, t, t, seq]
    else:
        row[1], row[3] = status, t


def _friend_fold(batches):
    """Fold one partition sorted by (pair, kind, seq) with :func:`apply_friend_step`."""
    out: list[tuple] = []
    key = None
    edges: dict = {}
    logs: dict = {}
    last_seq = None

    def flush():
        for (x, y), e in edges.items():
            if e is not None:
                out.append(("edge", e[2], None, None, x, y, e[0], e[1], None, None, None))
        for (x, y), (rid, st, cu, uu, created) in logs.items():
            out.append(("log", created, None, None, x, y, rid, None, st, cu, uu))

    for pdf in batches:
        cols = [pdf[c].tolist() for c in (
            "lo", "hi", "kind", "seq", "op", "x", "y", "relation_id", "pending", "log_status",
            "created_us", "updated_us", "t_us", "a_known", "b_known")]
        for (lo, hi, kind, seq, op, x, y, rid, pend, lst, cu, uu, t, ak, bk) in zip(*cols):
            if (lo, hi) != key:
                if key is not None:
                    flush()
                key, edges, logs, last_seq = (lo, hi), {}, {}, None
            if kind == _K_EDGE:
                edges[(x, y)] = [int(rid), bool(pend), None]
                continue
            if kind == _K_LOG:
                logs[(x, y)] = [int(rid), lst, int(cu), int(uu), None]
                continue
            if seq == last_seq:  # a redelivered copy of the command just applied
                continue
            last_seq = seq
            status = apply_friend_step(edges, logs, int(seq), op, x, y, int(t), ak, bk)
            out.append(("outcome", seq, op, status, x, y, None, None, None, None, None))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=_FRIEND_COLUMNS, dtype=object)
            out = []
    if key is not None:
        flush()
    if out:
        yield pd.DataFrame(out, columns=_FRIEND_COLUMNS, dtype=object)


def fold_friend_commands(cmds: DataFrame, edges: DataFrame, log: DataFrame, traders: DataFrame,
                         partitions: int | None = None) -> DataFrame:
    """Run the ordered friend fold; returns tagged rows (see ``FRIEND_FOLD_SCHEMA``).

    Only pairs named by a command enter the fold; the other edges and log rows
    are carried over unchanged by the caller.
    """
    spark = cmds.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = traders.select("username").distinct()
    c = (
        cmds.filter(F.col("op").isin(FRIEND_OPS))
        .join(names.select(F.col("username").alias("a"), F.lit(True).alias("a_known")), "a", "left")
        .join(names.select(F.col("username").alias("b"), F.lit(True).alias("b_known")), "b", "left")
        .select(
            F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"), F.lit(_K_CMD).alias("kind"),
            "seq", "op", F.col("a").alias("x"), F.col("b").alias("y"),
            F.lit(None).cast("long").alias("relation_id"), F.lit(None).cast("boolean").alias("pending"),
            F.lit(None).cast("string").alias("log_status"),
            F.lit(None).cast("long").alias("created_us"), F.lit(None).cast("long").alias("updated_us"),
            _micros_utc("ts").alias("t_us"),
            F.coalesce("a_known", F.lit(False)).alias("a_known"),
            F.coalesce("b_known", F.lit(False)).alias("b_known"),
        )
    )
    pairs = c.select("lo", "hi").distinct()
    e = edges.select(
        F.least("req_friend", "rec_friend").alias("lo"), F.greatest("req_friend", "rec_friend").alias("hi"),
        F.lit(_K_EDGE).alias("kind"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"),
        F.col("req_friend").alias("x"), F.col("rec_friend").alias("y"), "relation_id", "pending",
        F.lit(None).cast("string").alias("log_status"),
        F.lit(None).cast("long").alias("created_us"), F.lit(None).cast("long").alias("updated_us"),
        F.lit(None).cast("long").alias("t_us"), F.lit(False).alias("a_known"), F.lit(False).alias("b_known"),
    ).join(pairs, ["lo", "hi"], "left_semi")
    lg = log.select(
        F.least("sender_id", "receiver_id").alias("lo"), F.greatest("sender_id", "receiver_id").alias("hi"),
        F.lit(_K_LOG).alias("kind"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"),
        F.col("sender_id").alias("x"), F.col("receiver_id").alias("y"), F.col("request_id").alias("relation_id"),
        F.lit(None).cast("boolean").alias("pending"), F.col("status").alias("log_status"),
        _micros_ntz("created_at").alias("created_us"), _micros_ntz("updated_at").alias("updated_us"),
        F.lit(None).cast("long").alias("t_us"), F.lit(False).alias("a_known"), F.lit(False).alias("b_known"),
    ).join(pairs, ["lo", "hi"], "left_semi")
    stream = (
        e.unionByName(lg).unionByName(c)
        .repartition(n, "lo", "hi")
        .sortWithinPartitions("lo", "hi", "kind", "seq")
    )
    return stream.mapInPandas(_friend_fold, FRIEND_FOLD_SCHEMA)


def _micros_utc(col: str):
    return F.unix_micros(F.col(col))


class FriendResult:
    """Outcomes ``(seq, op, status)`` and the new edges and request log."""

    def __init__(self, outcomes: DataFrame, edges: DataFrame, log: DataFrame):
        self.outcomes, self.edges, self.log = outcomes, edges, log


def friend_result(folded: DataFrame, cmds: DataFrame, edges: DataFrame, log: DataFrame) -> FriendResult:
    """Split a fold output into outcomes and new tables; untouched pairs carry over."""
    outcomes = folded.filter(F.col("tag") == "outcome").select("seq", "op", "status")
    touched = cmds.filter(F.col("op").isin(FRIEND_OPS)).select(
        F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct()

    def untouched(df: DataFrame, x: str, y: str) -> DataFrame:
        return df.withColumn("lo", F.least(x, y)).withColumn("hi", F.greatest(x, y)).join(
            touched, ["lo", "hi"], "left_anti").drop("lo", "hi")

    fe = folded.filter(F.col("tag") == "edge")
    kept_e = fe.filter(F.col("relation_id").isNotNull()).select(
        "relation_id", F.col("x").alias("req_friend"), F.col("y").alias("rec_friend"), "pending")
    new_e = assign_ids(
        fe.filter(F.col("relation_id").isNull()).select(
            "seq", F.col("x").alias("req_friend"), F.col("y").alias("rec_friend"), "pending"),
        edges, "relation_id").drop("seq")
    new_edges = untouched(edges, "req_friend", "rec_friend").unionByName(kept_e).unionByName(
        new_e.select(*kept_e.columns))
    fl = folded.filter(F.col("tag") == "log").select(
        F.col("relation_id").alias("request_id"), F.col("x").alias("sender_id"), F.col("y").alias("receiver_id"),
        F.col("log_status").alias("status"), _ntz_from_micros("created_us").alias("created_at"),
        _ntz_from_micros("updated_us").alias("updated_at"), "seq")
    fresh = assign_ids(fl.filter(F.col("request_id").isNull()).drop("request_id"), log, "request_id")
    new_log = untouched(log, "sender_id", "receiver_id").unionByName(
        fl.filter(F.col("request_id").isNotNull()).drop("seq")).unionByName(fresh.drop("seq").select(*log.columns))
    return FriendResult(outcomes, new_edges, new_log)


def apply_friend_commands(cmds: DataFrame, edges: DataFrame, log: DataFrame, traders: DataFrame,
                          folded: DataFrame | None = None) -> FriendResult:
    """Apply an ordered log of friend_send/accept/deny/remove/withdraw commands.

    Usernames match exactly. Each distinct seq is one command, applied in
    ascending seq; see the single-kind rules in the module's fold. Pass
    ``folded`` to reuse a fold output that was already materialised.
    """
    if folded is None:
        folded = fold_friend_commands(cmds, edges, log, traders)
    return friend_result(folded, cmds, edges, log)


def friend_suggestions(edges: DataFrame, traders: DataFrame, k: int = 10, chunk: int = 1000) -> DataFrame:
    """The ``k`` users with whom each user shares the most friends, among those no edge joins to them.

    Friends of one user are each other's candidates. A user with many friends is split into chunks of about ``chunk``
    of them, so that no task pairs all; what tasks find is added up before it is shuffled. There are as many tasks as
    the pairs need, which are far more than the rows that make them.
    """
    names = traders.select("username").distinct()
    known = friends_of(edges).select(F.col("username").alias("user"), F.col("friend").alias("via")).join(names, F.col("user") == F.col("username"), "left_semi")
    friends = known.groupBy("via").agg(F.count("*").alias("n"))
    pairs = friends.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, int(pairs // PAIRS_PER_TASK))
    sizes = friends.select("via", F.ceil(F.col("n") / chunk).alias("chunks")).where("chunks > 1")
    dealt = known.join(sizes, "via", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    mine = dealt.select("via", F.pmod(F.xxhash64("user"), "chunks").alias("chunk"), "user")
    theirs = dealt.select("via", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), F.col("user").alias("suggestion"))
    mine, theirs = (side.repartition(tasks, "via", "chunk") for side in (mine, theirs))
    shared = mine.join(theirs.hint("merge"), ["via", "chunk"]).where(F.col("user") != F.col("suggestion")).groupBy("user", "suggestion").agg(F.count("*").alias("n_mutual"))
    ends = F.array(F.struct(F.col("req_friend").alias("user"), F.col("rec_friend").alias("suggestion")),
                   F.struct(F.col("rec_friend").alias("user"), F.col("req_friend").alias("suggestion")))
    joined = edges.select(F.explode(ends).alias("pair")).select("pair.*")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("n_mutual"), "suggestion"))
    best = shared.join(joined, ["user", "suggestion"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("user").alias("username"), "rank", "suggestion", "n_mutual")
