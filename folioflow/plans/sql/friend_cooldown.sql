-- Send attempts made less than five minutes after that ordered pair was rejected or deleted.
WITH a AS (SELECT DISTINCT seq, a, b, timezone('UTC', ts) AS t FROM command_log WHERE op = 'friend_send')
SELECT a.seq,
       EXISTS (SELECT 1 FROM friend_log l
               WHERE l.sender_id = a.a AND l.receiver_id = a.b AND l.status IN ('REJECTED', 'DELETED')
                 AND l.updated_at > a.t - INTERVAL 5 MINUTE) AS in_cooldown
FROM a
