"""Declared schemas, keys and rules of the app tables.

These mirror the app's table definitions: ids are 64-bit, money is
decimal(12,2), share counts decimal(10,2), wall-clock times are timestamps
without zone, and the command log carries UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
SHARES = T.DecimalType(10, 2)
VALUE = T.DecimalType(24, 4)
NTZ = T.TimestampNTZType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "traders": _s(("id", T.LongType()), ("username", T.StringType()), ("email", T.StringType()),
                  ("reg_date", NTZ)),
    "tickers": _s(("stock_symbol", T.StringType()), ("stock_name", T.StringType())),
    "price_bars": _s(("history_id", T.LongType()), ("stock_symbol", T.StringType()), ("ts", NTZ),
                     ("open_price", MONEY), ("high_price", MONEY), ("low_price", MONEY),
                     ("close_price", MONEY), ("volume", T.LongType()), ("is_history", T.BooleanType())),
    "portfolios": _s(("port_id", T.LongType()), ("user_id", T.LongType()), ("port_name", T.StringType()),
                     ("cash_dep", MONEY), ("reg_date", NTZ)),
    "holdings": _s(("hold_id", T.LongType()), ("port_id", T.LongType()), ("stock_symbol", T.StringType()),
                   ("quantity", SHARES)),
    "watchlists": _s(("list_id", T.LongType()), ("user_id", T.LongType()), ("name", T.StringType()),
                     ("created_at", NTZ), ("visibility", T.StringType())),
    "watchlist_items": _s(("list_id", T.LongType()), ("stock_symbol", T.StringType()),
                          ("quantity", T.IntegerType())),
    "list_grants": _s(("visibility_id", T.LongType()), ("list_id", T.LongType()), ("user_id", T.LongType())),
    "list_reviews": _s(("review_id", T.LongType()), ("user_id", T.LongType()), ("list_id", T.LongType()),
                       ("content", T.StringType()), ("created_at", NTZ), ("edited_at", NTZ)),
    "friend_edges": _s(("relation_id", T.LongType()), ("req_friend", T.StringType()),
                       ("rec_friend", T.StringType()), ("pending", T.BooleanType())),
    "friend_log": _s(("request_id", T.LongType()), ("sender_id", T.StringType()), ("receiver_id", T.StringType()),
                     ("status", T.StringType()), ("created_at", NTZ), ("updated_at", NTZ)),
    "command_log": _s(("seq", T.LongType()), ("ts", T.TimestampType()), ("op", T.StringType()),
                      ("user_id", T.LongType()), ("port_id", T.LongType()), ("to_port_id", T.LongType()),
                      ("amount", MONEY), ("symbol", T.StringType()), ("quantity", SHARES),
                      ("a", T.StringType()), ("b", T.StringType())),
}

APP_TABLES = [
    "traders", "tickers", "price_bars", "portfolios", "holdings", "watchlists", "watchlist_items",
    "list_grants", "list_reviews", "friend_edges", "friend_log",
]

# Column defaults declared by the app's tables; a null takes the default.
DEFAULTS: dict[str, dict[str, object]] = {
    "price_bars": {"is_history": True},
    "portfolios": {"cash_dep": 0},
    "watchlists": {"visibility": "private"},
    "friend_edges": {"pending": True},
}

# Columns allowed to be null: every other app-table column is NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "traders": {"reg_date"},
    "price_bars": {"is_history"},
    "portfolios": {"reg_date"},
    "watchlists": {"created_at"},
    "list_reviews": {"created_at", "edited_at"},
}

# Allowed values of checked text columns (exact case).
ALLOWED: dict[str, dict[str, list[str]]] = {
    "watchlists": {"visibility": ["private", "public", "shared"]},
    "friend_log": {"status": ["PENDING", "ACCEPTED", "REJECTED", "DELETED"]},
}

# Primary and unique keys declared by the tables.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "traders": [["id"], ["username"], ["email"]],
    "tickers": [["stock_symbol"]],
    "price_bars": [["history_id"], ["stock_symbol", "ts"]],
    "portfolios": [["port_id"]],
    "holdings": [["hold_id"], ["port_id", "stock_symbol"]],
    "watchlists": [["list_id"]],
    "watchlist_items": [["list_id", "stock_symbol"]],
    "list_grants": [["visibility_id"]],
    "list_reviews": [["review_id"]],
    "friend_edges": [["relation_id"], ["req_friend", "rec_friend"]],
    "friend_log": [["request_id"], ["sender_id", "receiver_id"]],
}

# Uniqueness kept only by the application's request handlers, not the tables.
APP_UNIQUE_KEYS: dict[str, list[tuple[str, list[str]]]] = {
    "portfolios": [("user_id,port_name", ["user_id", "port_name"])],
    "price_bars": [("stock_symbol,date(ts)", ["stock_symbol", "__date_ts"])],
    "list_grants": [("list_id,user_id", ["list_id", "user_id"])],
    "list_reviews": [("list_id,user_id", ["list_id", "user_id"])],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("portfolios", "user_id", "traders", "id"),
    ("watchlists", "user_id", "traders", "id"),
    ("list_grants", "user_id", "traders", "id"),
    ("list_reviews", "user_id", "traders", "id"),
    ("holdings", "port_id", "portfolios", "port_id"),
    ("holdings", "stock_symbol", "tickers", "stock_symbol"),
    ("watchlist_items", "stock_symbol", "tickers", "stock_symbol"),
    ("price_bars", "stock_symbol", "tickers", "stock_symbol"),
    ("watchlist_items", "list_id", "watchlists", "list_id"),
    ("list_grants", "list_id", "watchlists", "list_id"),
    ("list_reviews", "list_id", "watchlists", "list_id"),
    ("friend_edges", "req_friend", "traders", "username"),
    ("friend_edges", "rec_friend", "traders", "username"),
    ("friend_log", "sender_id", "traders", "username"),
    ("friend_log", "receiver_id", "traders", "username"),
]

ACCOUNT_OPS = ["deposit", "withdraw", "transfer", "buy", "sell"]
FRIEND_OPS = ["friend_send", "friend_accept", "friend_deny", "friend_remove", "friend_withdraw"]

# Fields each request kind must carry.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "deposit": ["user_id", "port_id", "amount"],
    "withdraw": ["user_id", "port_id", "amount"],
    "transfer": ["user_id", "port_id", "amount", "to_port_id"],
    "buy": ["user_id", "port_id", "symbol", "quantity"],
    "sell": ["user_id", "port_id", "symbol", "quantity"],
    **{op: ["a", "b"] for op in FRIEND_OPS},
}
ALL_OPS = ACCOUNT_OPS + FRIEND_OPS
