-- Each root reference type with itself and all transitive HasSubtype descendants.
WITH RECURSIVE s(root, subtype) AS (
  SELECT r, r FROM (VALUES ('i=31'), ('i=33'), ('i=40'), ('i=47')) v(r)
  UNION
  SELECT s.root, a.target FROM s JOIN address_refs a ON a.source = s.subtype AND a.reftype = 'i=45'
)
SELECT root, subtype FROM s
