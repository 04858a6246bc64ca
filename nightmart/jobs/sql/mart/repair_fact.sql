SELECT *, count(*) AS rows_deleted, 0::BIGINT AS rows_inserted
FROM (SELECT * FROM refresh_fact EXCEPT ALL SELECT * FROM build_fact)
GROUP BY ALL
UNION ALL
SELECT *, 0, count(*)
FROM (SELECT * FROM build_fact EXCEPT ALL SELECT * FROM refresh_fact)
GROUP BY ALL
