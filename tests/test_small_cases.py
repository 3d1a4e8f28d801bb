"""Hand-built inputs with odd rows, checked against brute-force versions written in plain Python."""

import datetime as dt
import fnmatch
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folioflow.operators import friends, integrity, prices, reviews, users
from folioflow.sources.tables import parse_command_log, validate_price_history

T0 = dt.datetime(2024, 1, 1)


def brute_register(reqs):
    taken_u, taken_e, out = set(), set(), {}
    for seq, u, e in sorted(reqs):
        if u in taken_u or e in taken_e:
            out[seq] = "duplicate_user"
        else:
            taken_u.add(u)
            taken_e.add(e)
            out[seq] = "ok"
    return out


@pytest.mark.parametrize("seed", range(4))
def test_register_users_matches_sequential_rule(spark, seed):
    rnd = random.Random(seed)
    # Made-up usernames and emails with many collisions, so chains of conflicts form.
    reqs = [(i * 3 + 1, rnd.choice("abcdef"), rnd.choice("uvwxyz")) for i in range(40)]
    cmds = spark.createDataFrame([(s, T0, u, e) for s, u, e in reqs], "seq long, ts timestamp_ntz, username string, email string")
    empty = spark.createDataFrame([], "id long, username string, email string, reg_date timestamp_ntz")
    outcomes, new = users.register_users(cmds, empty)
    got = {r.seq: r.status for r in outcomes.collect()}
    assert got == brute_register(reqs)
    assert new.count() == sum(1 for v in got.values() if v == "ok")
    ids = [r.id for r in new.orderBy("id").collect()]
    assert len(set(ids)) == len(ids)


def test_search_other_users_matches_brute_force(spark):
    # Made-up usernames with wildcards, case changes and Unicode.
    names = ["Ka_mi1", "kaXmi", "KA.9", "ka%z", "bob", "Bobby", "_under", "ÉLAN", "élan2", "x", ""]
    traders = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "id long, username string")
    prefixes = [(1, "ka_"), (2, "Bo"), (3, "_u"), (4, "%"), (5, "élan"), (6, ""), (7, "k%1"), (8, "zz")]
    searches = spark.createDataFrame(prefixes, "user_id long, prefix string")
    got = {(r.user_id, r.match_id) for r in users.search_other_users(traders, searches).collect()}

    def like(text, pat):
        glob = "".join("*" if c == "%" else "?" if c == "_" else "[" + c + "]" if c in "[]*?" else c for c in pat)
        return fnmatch.fnmatchcase(text.lower(), glob.lower() + "*")

    want = {(u, i + 1) for u, p in prefixes for i, n in enumerate(names) if i + 1 != u and like(n, p)}
    assert got == want


def test_append_bars_first_write_of_a_day_wins(spark):
    hist = spark.createDataFrame([("AAA", dt.datetime(2024, 1, 2))], "stock_symbol string, ts timestamp_ntz")
    tickers = spark.createDataFrame([("AAA",), ("BBB",)], "stock_symbol string")
    rows = [(5, "AAA", dt.datetime(2024, 1, 2, 15)), (3, "BBB", dt.datetime(2024, 1, 2, 9)),
            (4, "BBB", dt.datetime(2024, 1, 2, 8)), (6, "bbb", dt.datetime(2024, 1, 3)),
            (7, "BBB", dt.datetime(1999, 1, 3))]
    cmds = spark.createDataFrame([(s, sym, t, Decimal("1.00"), Decimal("1.00"), Decimal("1.00"), Decimal("1.00"), 1)
                                  for s, sym, t in rows],
                                 "seq long, stock_symbol string, ts timestamp_ntz, open_price decimal(12,2), "
                                 "high_price decimal(12,2), low_price decimal(12,2), close_price decimal(12,2), volume long")
    outcomes, accepted = prices.append_bars(hist, tickers, cmds)
    assert {r.seq: r.status for r in outcomes.collect()} == {
        5: "duplicate_day", 3: "ok", 4: "duplicate_day", 6: "stock_not_found", 7: "ok"}
    assert sorted(r.history_id for r in accepted.collect()) == [3, 7]


def test_create_reviews_and_delete_reviews(spark):
    lists_df = spark.createDataFrame([(1, 10, "public"), (2, 10, "private"), (3, 10, "private")],
                                     "list_id long, user_id long, visibility string")
    grants = spark.createDataFrame([(1, 3, 20), (2, 3, 20)], "visibility_id long, list_id long, user_id long")
    traders = spark.createDataFrame([(10,), (20,), (21,)], "id long")
    empty = spark.createDataFrame([], "review_id long, user_id long, list_id long, content string, "
                                      "created_at timestamp_ntz, edited_at timestamp_ntz")
    cmds = spark.createDataFrame([
        (1, 20, 2, "x"), (2, 20, 1, "x"), (3, 20, 1, "y"), (4, 10, 2, "own"), (5, 20, 3, "granted"),
        (6, 99, 1, "nobody"), (7, 21, 9, "missing list")], "seq long, user_id long, list_id long, content string"
    ).withColumn("ts", F.lit(T0))
    outcomes, new = reviews.create_reviews(cmds, lists_df, grants, empty, traders)
    assert {r.seq: r.status for r in outcomes.collect()} == {
        1: "no_access", 2: "ok", 3: "duplicate_review", 4: "ok", 5: "ok", 6: "user_not_found", 7: "no_access"}
    ids = {r.review_id: r for r in new.collect()}
    assert len(ids) == 3
    dels = spark.createDataFrame([(1, 20, min(ids)), (2, 20, min(ids)), (3, 10, max(ids)), (4, None, max(ids)),
                                  (5, 21, 12345)], "seq long, user_id long, review_id long")
    out, left = reviews.delete_reviews(dels, new, lists_df.withColumn("name", F.lit("n")))
    got = {r.seq: r.status for r in out.collect()}
    assert got[1] in ("ok", "not_authorized") and got[2] == "not_authorized"
    assert got[3] == "ok" and got[4] == "not_authorized" and got[5] == "not_authorized"


def test_assign_ids_laws(spark):
    existing = spark.createDataFrame([(5,), (90,)], "review_id long")
    new = spark.createDataFrame([(s,) for s in (7, 3, 100, 42)], "seq long")
    got = sorted((r.seq, r.review_id) for r in integrity.assign_ids(new, existing, "review_id").collect())
    ids = [i for _, i in got]
    assert min(ids) > 90 and len(set(ids)) == len(ids) and ids == sorted(ids)


def test_cascade_counts_each_row_once(spark):
    traders = spark.createDataFrame([(1, "a", "a@x", None), (2, "b", "b@x", T0)],
                                    "id long, username string, email string, reg_date timestamp_ntz")
    tables = {
        "traders": traders,
        "portfolios": spark.createDataFrame([(10, 1), (11, 2)], "port_id long, user_id long"),
        "holdings": spark.createDataFrame([(1, 10), (2, 11), (3, 99)], "hold_id long, port_id long"),
        "watchlists": spark.createDataFrame([(5, 1), (6, 2)], "list_id long, user_id long"),
        "watchlist_items": spark.createDataFrame([(5, "A"), (6, "A")], "list_id long, stock_symbol string"),
        # a grant on the user's own list to the user: reached twice, counted once
        "list_grants": spark.createDataFrame([(1, 5, 1), (2, 6, 1), (3, 6, 2)], "visibility_id long, list_id long, user_id long"),
        "list_reviews": spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 2, 6)], "review_id long, user_id long, list_id long"),
        "friend_edges": spark.createDataFrame([(1, "a", "b"), (2, "b", "a"), (3, "b", "c"), (4, "a", "a")],
                                              "relation_id long, req_friend string, rec_friend string"),
        "friend_log": spark.createDataFrame([(1, "b", "a"), (2, "c", "b")], "request_id long, sender_id string, receiver_id string"),
    }
    counts, kept = integrity.cascade_delete(tables, spark.createDataFrame([(1,)], "id long"))
    got = {r.table_name: r.removed_rows for r in counts.collect()}
    assert got == {"traders": 1, "portfolios": 1, "holdings": 1, "watchlists": 1, "watchlist_items": 1,
                   "list_grants": 2, "list_reviews": 2, "friend_edges": 3, "friend_log": 1}
    assert kept["holdings"].count() == 2


def test_upsert_request_log_keeps_ids_and_created(spark):
    log = spark.createDataFrame([(1, "a", "b", "REJECTED", T0, T0)],
                                "request_id long, sender_id string, receiver_id string, status string, "
                                "created_at timestamp_ntz, updated_at timestamp_ntz")
    utc = dt.timezone.utc
    entries = spark.createDataFrame([
        (5, "a", "b", "DELETED", dt.datetime(2024, 2, 1, tzinfo=utc)),
        (4, "a", "b", "REJECTED", dt.datetime(2024, 3, 1, tzinfo=utc)),
        (7, "b", "a", "REJECTED", dt.datetime(2024, 4, 1, tzinfo=utc)),
        (6, "b", "a", "DELETED", dt.datetime(2024, 5, 1, tzinfo=utc))],
        "seq long, sender_id string, receiver_id string, status string, ts timestamp")
    rows = {(r.sender_id, r.receiver_id): r for r in friends.upsert_request_log(log, entries).collect()}
    assert rows[("a", "b")].request_id == 1 and rows[("a", "b")].created_at == T0
    assert rows[("a", "b")].status == "DELETED" and rows[("a", "b")].updated_at == dt.datetime(2024, 2, 1)
    assert rows[("b", "a")].status == "REJECTED" and rows[("b", "a")].created_at == dt.datetime(2024, 5, 1)
    assert rows[("b", "a")].request_id > 1


def test_friend_cooldown_boundary_and_literal_rule(spark):
    utc = dt.timezone.utc
    log = spark.createDataFrame([
        (1, "a", "b", "REJECTED", T0, dt.datetime(2024, 1, 1, 12, 0)),
        (2, "c", "d", "DELETED", T0, dt.datetime(2020, 1, 1))],
        "request_id long, sender_id string, receiver_id string, status string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
    attempts = spark.createDataFrame([
        (1, "a", "b", dt.datetime(2024, 1, 1, 12, 4, 59, tzinfo=utc)),
        (2, "a", "b", dt.datetime(2024, 1, 1, 12, 5, tzinfo=utc)),
        (3, "b", "a", dt.datetime(2024, 1, 1, 12, 1, tzinfo=utc)),
        (4, "c", "d", dt.datetime(2024, 1, 1, 13, 0, tzinfo=utc))], "seq long, a string, b string, ts timestamp")
    got = {r.seq: r.in_cooldown for r in friends.friend_cooldown(attempts, log).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
    lit = {r.seq: r.in_cooldown for r in friends.friend_cooldown(attempts, log, literal=True).collect()}
    assert lit == {1: True, 2: False, 3: True, 4: True}


def test_parse_command_log_and_price_validation(spark):
    utc = dt.timezone.utc
    raw = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, tzinfo=utc), "deposit", 1, 1, None, Decimal("5.00"), None, None, None, None),
        (1, dt.datetime(2024, 1, 1, tzinfo=utc), "deposit", 1, 1, None, Decimal("5.00"), None, None, None, None),
        (2, dt.datetime(2024, 1, 1, tzinfo=utc), "transfer", 1, 1, None, Decimal("5.00"), None, None, None, None),
        (3, dt.datetime(2024, 1, 1, tzinfo=utc), "dance", 1, 1, None, None, None, None, None, None),
        (4, dt.datetime(2024, 1, 1, tzinfo=utc), "friend_send", None, None, None, None, None, None, "a", "b"),
    ], "seq long, ts timestamp, op string, user_id long, port_id long, to_port_id long, amount decimal(12,2), "
       "symbol string, quantity decimal(10,2), a string, b string")
    kept, bad = parse_command_log(raw)
    assert sorted(r.seq for r in kept.collect()) == [1, 4]
    assert {r.seq: r.reason for r in bad.collect()} == {2: "missing_field", 3: "unknown_op"}
    bars = spark.createDataFrame([
        (1, "A", T0, Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1, None),
        (2, "A", T0, Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1, True),
        (3, "Z", T0, Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1, False),
        (4, "A", None, Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1, False)],
        "history_id long, stock_symbol string, ts timestamp_ntz, open_price decimal(12,2), high_price decimal(12,2), "
        "low_price decimal(12,2), close_price decimal(12,2), volume long, is_history boolean")
    tickers = spark.createDataFrame([("A",)], "stock_symbol string")
    kept, bad = validate_price_history(bars, tickers)
    assert [(r.history_id, r.is_history) for r in kept.collect()] == [(1, True)]
    assert {r.history_id: r.reason for r in bad.collect()} == {2: "duplicate_bar", 3: "unknown_symbol", 4: "null_field"}


def test_integrity_reports_every_rule(spark):
    from folioflow.sources.schemas import APP_TABLES, SCHEMAS

    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in APP_TABLES}
    tables["watchlists"] = spark.createDataFrame([(1, 1, "n", None, "Public"), (1, None, "m", None, None)],
                                                 SCHEMAS["watchlists"])
    report = {(r.table_name, r.rule): r.bad_rows for r in integrity.integrity_audit(tables).collect()}
    assert report[("watchlists", "allowed:visibility")] == 1
    assert report[("watchlists", "not_null:visibility")] == 1
    assert report[("watchlists", "unique:list_id")] == 2
    assert report[("watchlists", "fk:user_id")] == 1
    assert report[("traders", "unique:id")] == 0
    assert {table for table, _ in report} == set(APP_TABLES)
