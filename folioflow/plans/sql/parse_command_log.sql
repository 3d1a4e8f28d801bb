-- One row per seq; unknown ops and requests missing a field their op needs are left out.
SELECT DISTINCT seq, ts, op, user_id, port_id, to_port_id, amount, symbol, quantity, a, b
FROM command_log
WHERE CASE
  WHEN op IN ('deposit', 'withdraw') THEN user_id IS NOT NULL AND port_id IS NOT NULL AND amount IS NOT NULL
  WHEN op = 'transfer' THEN user_id IS NOT NULL AND port_id IS NOT NULL AND amount IS NOT NULL
                            AND to_port_id IS NOT NULL
  WHEN op IN ('buy', 'sell') THEN user_id IS NOT NULL AND port_id IS NOT NULL AND symbol IS NOT NULL
                                  AND quantity IS NOT NULL
  WHEN op IN ('friend_send', 'friend_accept', 'friend_deny', 'friend_remove', 'friend_withdraw')
    THEN a IS NOT NULL AND b IS NOT NULL
  ELSE false END
