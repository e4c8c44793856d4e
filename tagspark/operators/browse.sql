-- One hop of hierarchical references (i=33 and its subtypes) from each well-formed requested node.
WITH RECURSIVE h(t) AS (
  SELECT 'i=33'
  UNION
  SELECT a.target FROM h JOIN address_refs a ON a.source = h.t AND a.reftype = 'i=45'
),
starts AS (
  SELECT DISTINCT c AS node_id
  FROM (SELECT regexp_replace(regexp_replace(requested, '^\s+|\s+$', '', 'g'), '^ns=0;', '') AS c FROM tag_requests)
  WHERE regexp_full_match(c, '(?s)(i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)')
)
SELECT source, ordinal, reftype, target FROM address_refs
WHERE source IN (SELECT node_id FROM starts) AND reftype IN (SELECT t FROM h)
