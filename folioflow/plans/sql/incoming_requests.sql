SELECT e.rec_friend AS username, e.relation_id, e.req_friend AS requester, u.id AS requester_id
FROM friend_edges e JOIN traders u ON u.username = e.req_friend WHERE e.pending
