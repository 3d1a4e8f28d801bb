WITH joined AS (SELECT req_friend AS u, rec_friend AS v, pending FROM friend_edges UNION ALL SELECT rec_friend, req_friend, pending FROM friend_edges),
friend AS (SELECT DISTINCT u, v FROM joined WHERE NOT pending AND u <> v),
shared AS (
  SELECT a.u, b.u AS w, count(*) AS n FROM friend a JOIN friend b ON a.v = b.v AND a.u <> b.u
  WHERE a.u IN (SELECT username FROM traders) AND b.u IN (SELECT username FROM traders) GROUP BY 1, 2),
open AS (SELECT * FROM shared s WHERE NOT EXISTS (SELECT 1 FROM joined j WHERE j.u = s.u AND j.v = s.w)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY n DESC, w) AS rank FROM open)
SELECT u AS username, rank, w AS suggestion, n AS n_mutual FROM ranked WHERE rank <= 10
