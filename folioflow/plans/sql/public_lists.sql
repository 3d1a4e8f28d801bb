SELECT list_id, user_id, name, created_at FROM watchlists WHERE visibility = 'public'
