SELECT req_friend AS username, rec_friend AS friend FROM friend_edges WHERE NOT pending
UNION
SELECT rec_friend, req_friend FROM friend_edges WHERE NOT pending
