-- References whose target has no node row.
SELECT source, ordinal, reftype, target FROM address_refs
WHERE target NOT IN (SELECT nodeid FROM address_nodes)
