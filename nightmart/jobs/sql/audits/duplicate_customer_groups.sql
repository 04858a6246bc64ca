WITH RECURSIVE folded AS (
    SELECT c_custkey, nullif(translate(
        trim(COLUMNS('c_phone|c_name|c_address'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS '\0'
    FROM core_customer
), links AS (
    SELECT a.c_custkey AS here, b.c_custkey AS there FROM folded AS a JOIN folded AS b USING (c_phone)
    UNION
    SELECT a.c_custkey, b.c_custkey FROM folded AS a JOIN folded AS b USING (c_name, c_address)
), reached(c_custkey, member) AS (
    SELECT c_custkey, c_custkey FROM folded
    UNION
    SELECT c_custkey, there FROM reached JOIN links ON here = member
)
SELECT c_custkey, min(member) AS group_key, count(*) AS group_size FROM reached GROUP BY ALL
