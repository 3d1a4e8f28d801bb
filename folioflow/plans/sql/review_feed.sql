-- The twenty newest reviews that each user's friends wrote on lists the user owns, was granted or that are public.
WITH friends AS (
  SELECT DISTINCT u.id AS user_id, a.id AS author_id, a.username AS friend
  FROM friend_edges e
  JOIN traders u ON u.username IN (e.req_friend, e.rec_friend)
  JOIN traders a ON a.username IN (e.req_friend, e.rec_friend) AND a.id <> u.id
  WHERE NOT e.pending),
seen AS (
  SELECT f.user_id, r.review_id, f.friend, w.list_id, w.name AS list_name, r.content, r.created_at,
         row_number() OVER (PARTITION BY f.user_id ORDER BY r.created_at DESC NULLS LAST, r.review_id) AS rank
  FROM friends f JOIN list_reviews r ON r.user_id = f.author_id JOIN watchlists w ON w.list_id = r.list_id
  WHERE w.visibility = 'public' OR w.user_id = f.user_id
     OR EXISTS (SELECT 1 FROM list_grants g WHERE g.list_id = w.list_id AND g.user_id = f.user_id))
SELECT user_id, rank, review_id, friend, list_id, list_name, content, created_at FROM seen WHERE rank <= 20
