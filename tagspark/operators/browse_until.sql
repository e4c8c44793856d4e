-- Each Object's references in ordinal order up to the first whose target is a Variable or repeats an earlier target.
WITH r AS (
  SELECT a.*,
         COALESCE(a.target IN (SELECT nodeid FROM address_nodes WHERE nodeclass = 2), false) AS seen,
         row_number() OVER (PARTITION BY a.source, a.target ORDER BY a.ordinal) > 1 AS repeated
  FROM address_refs a WHERE a.source IN (SELECT nodeid FROM address_nodes WHERE nodeclass = 1)
),
c AS (
  SELECT *, max(CAST(seen OR repeated AS INT)) OVER (PARTITION BY source ORDER BY ordinal
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cut
  FROM r
)
SELECT source, ordinal, reftype, target FROM c WHERE cut = 0
