"""Table integrity: the app's keys, foreign keys and value rules as audit jobs, cascades, id assignment.

Each rule is one aggregate that always yields exactly one row (zero
included), so the reports are complete; all of them are scans with
map-side partial aggregation, and anti joins for foreign keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.sources.schemas import (
    ALLOWED,
    APP_TABLES,
    APP_UNIQUE_KEYS,
    FOREIGN_KEYS,
    NULLABLE,
    SCHEMAS,
    UNIQUE_KEYS,
)

REPORT_COLUMNS = ["table_name", "rule", "bad_rows"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame of rule counts into ``(table_name, rule, bad_rows)`` rows."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").cast("bigint").alias("bad_rows"))
                      for r in rules])
    return counts.select(F.explode(pairs).alias("x")).select(
        F.lit(table).alias("table_name"), "x.rule", "x.bad_rows")


def check_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking NOT NULL or an allowed-value list, per table and rule (zeros included)."""
    out = []
    for name in APP_TABLES:
        df = tables[name]
        aggs, rules = [], []
        for field in SCHEMAS[name].fields:
            if field.name in NULLABLE.get(name, set()):
                continue
            rule = f"not_null:{field.name}"
            aggs.append(F.count(F.when(F.col(field.name).isNull(), 1)).alias(rule))
            rules.append(rule)
        for col, values in ALLOWED.get(name, {}).items():
            rule = f"allowed:{col}"
            aggs.append(F.count(F.when(F.col(col).isNotNull() & ~F.col(col).isin(values), 1)).alias(rule))
            rules.append(rule)
        out.append(_stack(name, df.agg(*aggs), rules))
    return _union(out)


def duplicated_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """One-row count of rows whose key occurs more than once; null key parts are skipped."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).count().agg(
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("bad_rows"))


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a declared primary or unique key, per rule ``unique:<columns>``."""
    out = []
    for name, keys in UNIQUE_KEYS.items():
        for cols in keys:
            out.append(duplicated_rows(tables[name], cols).select(
                F.lit(name).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"), "bad_rows"))
    return _union(out)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows with a non-null reference missing from the parent, per rule ``fk:<column>``."""
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pcol).alias(col)).distinct()
        orphans = tables[child].select(col).filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        out.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows")).select(
            F.lit(child).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "bad_rows"))
    return _union(out)


def check_app_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Uniqueness kept only by the application (portfolio names, one bar a day, one grant or review)."""
    out = []
    for name, rules in APP_UNIQUE_KEYS.items():
        df = tables[name]
        if name == "price_bars":
            df = df.withColumn("__date_ts", F.to_date("ts"))
        for rule, cols in rules:
            out.append(duplicated_rows(df, cols).select(
                F.lit(name).alias("table_name"), F.lit(f"unique:{rule}").alias("rule"), "bad_rows"))
    return _union(out)


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All rules in one report: values, declared keys, foreign keys and application keys."""
    return _union([check_values(tables), check_unique_keys(tables), check_foreign_keys(tables),
                   check_app_keys(tables)])


CASCADE_TABLES = ["traders", "portfolios", "holdings", "watchlists", "watchlist_items", "list_grants",
                  "list_reviews", "friend_edges", "friend_log"]


def cascade_delete(tables: dict[str, DataFrame], user_ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete users ``user_ids(id)`` and everything depending on them.

    Follows the cascading keys: a user's portfolios and their holdings, a
    user's lists and their items, grants and reviews, grants to and reviews
    by the user, and friend edges and log rows naming the user. Returns
    ``(table_name, removed_rows)`` per table (each row counted once) and the
    tables without the removed rows.
    """
    traders = tables["traders"]
    gone_users = traders.join(user_ids.select("id").distinct(), "id", "left_semi")
    uid = gone_users.select(F.col("id").alias("user_id")).distinct()
    names = gone_users.select(F.col("username").alias("__name")).distinct()
    ports = tables["portfolios"].join(uid, "user_id", "left_semi").select("port_id").distinct()
    lists = tables["watchlists"].join(uid, "user_id", "left_semi").select("list_id").distinct()

    def by_any(df: DataFrame, keys: list[tuple[str, DataFrame]]) -> DataFrame:
        """Flag rows matching any (column, key set); each row is flagged once."""
        flagged = df
        conds = []
        for i, (col, keyset) in enumerate(keys):
            k = keyset.select(F.col(keyset.columns[0]).alias(col)).distinct().withColumn(f"__hit{i}", F.lit(True))
            flagged = flagged.join(k, col, "left")
            conds.append(F.col(f"__hit{i}").isNotNull())
        hit = reduce(lambda a, b: a | b, conds)
        return flagged.withColumn("__gone", hit).select(*df.columns, "__gone")

    flagged = {
        "traders": by_any(traders, [("id", uid)]),
        "portfolios": by_any(tables["portfolios"], [("user_id", uid)]),
        "holdings": by_any(tables["holdings"], [("port_id", ports)]),
        "watchlists": by_any(tables["watchlists"], [("user_id", uid)]),
        "watchlist_items": by_any(tables["watchlist_items"], [("list_id", lists)]),
        "list_grants": by_any(tables["list_grants"], [("list_id", lists), ("user_id", uid)]),
        "list_reviews": by_any(tables["list_reviews"], [("list_id", lists), ("user_id", uid)]),
        "friend_edges": by_any(tables["friend_edges"], [("req_friend", names), ("rec_friend", names)]),
        "friend_log": by_any(tables["friend_log"], [("sender_id", names), ("receiver_id", names)]),
    }
    counts = _union([
        df.agg(F.count(F.when(F.col("__gone"), 1)).cast("bigint").alias("removed_rows")).select(
            F.lit(name).alias("table_name"), "removed_rows")
        for name, df in flagged.items()
    ])
    kept = {name: df.filter(~F.col("__gone")).drop("__gone") for name, df in flagged.items()}
    return counts, kept


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str, seq_col: str = "seq") -> DataFrame:
    """Give rows increasing ids above the current maximum, ordered by ``seq_col``; gaps allowed.

    ``new_id = max(existing id) + (seq - min(seq) + 1)``: two one-row
    aggregates joined in, no global window or single-task numbering.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("__top"))
    low = new_rows.agg(F.min(seq_col).cast("bigint").alias("__low"))
    bounds = F.broadcast(top.crossJoin(low))
    return new_rows.crossJoin(bounds).withColumn(
        id_col, (F.col("__top") + F.col(seq_col) - F.col("__low") + F.lit(1)).cast("bigint")
    ).drop("__top", "__low")
