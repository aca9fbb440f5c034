-- Connected clusters of current users and companies linked by default
-- company and ownership; each node labelled with the least id in its cluster.
WITH RECURSIVE u AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY extraction_date DESC NULLS LAST,
               email DESC NULLS LAST, default_company DESC NULLS LAST) AS rn
        FROM raw_users) WHERE rn = 1 AND user_id IS NOT NULL
), c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY extraction_date DESC NULLS LAST,
               owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST,
               state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM raw_companies) WHERE rn = 1 AND company_id IS NOT NULL
), edges AS (
    SELECT 'user' AS atype, user_id AS a, 'company' AS btype, default_company AS b FROM u WHERE default_company IS NOT NULL
    UNION ALL
    SELECT 'company', company_id, 'user', owner FROM c WHERE owner IS NOT NULL
), both_ways AS (
    SELECT atype, a, btype, b FROM edges UNION SELECT btype, b, atype, a FROM edges
), nodes AS (
    SELECT 'user' AS t, user_id AS id FROM u
    UNION SELECT 'company', company_id FROM c
    UNION SELECT btype, b FROM edges
), reach(t, id, rt, rid) AS (
    SELECT t, id, t, id FROM nodes
    UNION
    SELECT r.t, r.id, e.btype, e.b FROM reach r JOIN both_ways e ON r.rt = e.atype AND r.rid = e.a
)
SELECT id AS node_id, t AS node_type, min(rid) AS cluster_id FROM reach GROUP BY id, t
