-- Per trader: friends, incoming and outgoing pending requests (requests need a known other side).
WITH f AS (SELECT req_friend AS u, rec_friend AS v FROM friend_edges WHERE NOT pending
           UNION SELECT rec_friend, req_friend FROM friend_edges WHERE NOT pending)
SELECT t.id, t.username,
       (SELECT count(*) FROM f WHERE f.u = t.username) AS n_friends,
       (SELECT count(*) FROM friend_edges e JOIN traders r ON r.username = e.req_friend
         WHERE e.pending AND e.rec_friend = t.username) AS n_incoming,
       (SELECT count(*) FROM friend_edges e JOIN traders r ON r.username = e.rec_friend
         WHERE e.pending AND e.req_friend = t.username) AS n_outgoing
FROM traders t
