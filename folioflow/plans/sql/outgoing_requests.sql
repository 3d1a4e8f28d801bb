SELECT e.req_friend AS username, e.relation_id, e.rec_friend AS recipient, u.id AS recipient_id
FROM friend_edges e JOIN traders u ON u.username = e.rec_friend WHERE e.pending
