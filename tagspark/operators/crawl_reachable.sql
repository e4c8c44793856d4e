-- Nodes reachable from Types and Objects along every reference but HasProperty and numeric type-definition ones.
WITH RECURSIVE td(t) AS (
  SELECT 'i=40'
  UNION
  SELECT a.target FROM td JOIN address_refs a ON a.source = td.t AND a.reftype = 'i=45'
),
followed AS (
  SELECT source, target FROM address_refs
  WHERE reftype <> 'i=46' AND reftype NOT IN (SELECT t FROM td WHERE regexp_full_match(t, 'i=[0-9]+'))
),
reach(nodeid) AS (
  SELECT r FROM (VALUES ('i=86'), ('i=85')) v(r)
  UNION
  SELECT f.target FROM reach JOIN followed f ON f.source = reach.nodeid
)
SELECT nodeid FROM reach
