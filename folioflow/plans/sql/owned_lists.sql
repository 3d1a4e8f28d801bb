SELECT user_id, list_id, name, visibility FROM watchlists WHERE user_id IN (SELECT id FROM traders)
