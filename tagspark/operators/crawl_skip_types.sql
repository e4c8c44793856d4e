-- Reachable nodes when nodes whose first type definition is ns=1;s=ValveType are neither kept nor followed.
WITH RECURSIVE td(t) AS (
  SELECT 'i=40'
  UNION
  SELECT a.target FROM td JOIN address_refs a ON a.source = td.t AND a.reftype = 'i=45'
),
types AS (
  SELECT source AS nodeid, arg_min(target, ordinal) AS type_nodeid
  FROM address_refs WHERE reftype IN (SELECT t FROM td) GROUP BY source
),
skipped AS (SELECT nodeid FROM types WHERE type_nodeid IN ('ns=1;s=ValveType')),
followed AS (
  SELECT source, target FROM address_refs
  WHERE reftype <> 'i=46' AND reftype NOT IN (SELECT t FROM td WHERE regexp_full_match(t, 'i=[0-9]+'))
    AND source NOT IN (SELECT nodeid FROM skipped) AND target NOT IN (SELECT nodeid FROM skipped)
),
reach(nodeid) AS (
  SELECT r FROM (VALUES ('i=86'), ('i=85')) v(r) WHERE r NOT IN (SELECT nodeid FROM skipped)
  UNION
  SELECT f.target FROM reach JOIN followed f ON f.source = reach.nodeid
)
SELECT nodeid FROM reach
