"""Plain sequential models of the ordered folds: one global loop over the log in seq order.

They share no code with the library and use Decimal arithmetic, so agreement
with the distributed folds checks partitioning, ordering and rounding.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

CENT = Decimal("0.01")
MONEY_MAX = Decimal("9999999999.99")
SHARES_MAX = Decimal("99999999.99")


def _d(v):
    if v is None or (not isinstance(v, Decimal) and pd.isna(v)):
        return None
    return Decimal(v)


def latest_closes(bars: pd.DataFrame) -> dict:
    last = bars.sort_values("ts").groupby("stock_symbol").tail(1)
    return {r.stock_symbol: Decimal(r.close_price) for r in last.itertuples()}


def account_model(cmds, portfolios, holdings, bars, tickers):
    cash = {int(r.port_id): Decimal(r.cash_dep) for r in portfolios.itertuples()}
    owner = {int(r.port_id): int(r.user_id) for r in portfolios.itertuples()}
    hold = {(int(r.port_id), r.stock_symbol): Decimal(r.quantity) for r in holdings.itertuples()}
    price = latest_closes(bars)
    listed = set(tickers.stock_symbol)
    out = {}
    for r in cmds.sort_values("seq", kind="stable").itertuples():
        seq = int(r.seq)
        if seq in out or r.op not in ("deposit", "withdraw", "transfer", "buy", "sell"):
            continue
        p = None if pd.isna(r.port_id) else int(r.port_id)
        to = None if pd.isna(r.to_port_id) else int(r.to_port_id)
        user = None if pd.isna(r.user_id) else int(r.user_id)
        amt, qty = _d(r.amount), _d(r.quantity)
        mine = p in owner and user is not None and owner[p] == user
        cost = None
        status = None
        if r.op in ("deposit", "withdraw", "transfer"):
            if amt is None or amt <= 0 or (r.op == "deposit" and p in cash and cash[p] + amt > MONEY_MAX):
                status = "invalid_amount"
            elif not mine:
                status = "source_not_found" if r.op == "transfer" else "not_owner"
            elif r.op == "deposit":
                cash[p] += amt
            elif amt > cash[p]:
                status = "insufficient_funds"
            elif r.op == "withdraw":
                cash[p] -= amt
            elif to not in owner or owner[to] != user:
                status = "target_not_found"
            else:
                cash[p] -= amt
                cash[to] += amt
        else:
            sym = r.symbol
            px = price.get(sym)
            if qty is None or qty <= 0:
                status = "invalid_amount"
            elif not mine:
                status = "not_owner"
            elif r.op == "buy":
                if sym not in listed:
                    status = "stock_not_found"
                elif px is None:
                    status = "price_not_found"
                else:
                    c = (qty * px).quantize(CENT, rounding=ROUND_HALF_UP)
                    if c > cash[p]:
                        status = "insufficient_funds"
                    else:
                        cash[p] -= c
                        hold[(p, sym)] = hold.get((p, sym), Decimal(0)) + qty
                        cost = c
            else:
                if px is None:
                    status = "price_not_found"
                elif (p, sym) not in hold:
                    status = "not_held"
                elif qty > hold[(p, sym)]:
                    status = "insufficient_quantity"
                else:
                    c = (qty * px).quantize(CENT, rounding=ROUND_HALF_UP)
                    cash[p] += c
                    left = hold[(p, sym)] - qty
                    if left < 1:
                        del hold[(p, sym)]
                    else:
                        hold[(p, sym)] = left
                    cost = c
        status = status or "ok"
        q_after = hold.get((p, r.symbol)) if r.op in ("buy", "sell") else None
        out[seq] = (status, cost, cash.get(p), q_after, cash.get(to) if r.op == "transfer" else None)
    return out, cash, hold


def friend_model(cmds, edges, log, traders):
    e = {(r.req_friend, r.rec_friend): bool(r.pending) for r in edges.itertuples()}
    lg = {(r.sender_id, r.receiver_id): [r.status, pd.Timestamp(r.updated_at)] for r in log.itertuples()}
    names = set(traders.username)
    out = {}
    five = pd.Timedelta(minutes=5)
    for r in cmds.sort_values("seq", kind="stable").itertuples():
        seq = int(r.seq)
        if seq in out or not str(r.op).startswith("friend_"):
            continue
        a, b = r.a, r.b
        t = pd.Timestamp(r.ts).tz_convert("UTC").tz_localize(None)
        if r.op == "friend_send":
            if e.get((b, a)) is True:
                e[(b, a)] = False
                status = "auto_accepted"
            elif (a, b) in e:
                status = "already_exists"
            elif (a, b) in lg and lg[(a, b)][0] in ("REJECTED", "DELETED") and lg[(a, b)][1] > t - five:
                status = "cooldown"
            elif a not in names or b not in names:
                status = "user_not_found"
            else:
                e[(a, b)] = True
                status = "ok"
        elif r.op == "friend_accept":
            status = "ok" if (a, b) in e else "request_not_found"
            if status == "ok":
                e[(a, b)] = False
        elif r.op in ("friend_deny", "friend_withdraw"):
            if e.get((a, b)) is True:
                del e[(a, b)]
                if r.op == "friend_deny":
                    lg[(a, b)] = ["REJECTED", t]
                status = "ok"
            else:
                status = "request_not_found"
        else:
            if (a, b) in e or (b, a) in e:
                e.pop((a, b), None)
                e.pop((b, a), None)
                lg[(a, b)] = ["DELETED", t]
                status = "ok"
            else:
                status = "friend_not_found"
        out[seq] = status
    return out, e, lg
