-- Writable variables with their snapshot value.
SELECT n.nodeid, n.datatype, c.value_type, c.v_bool, c.v_int, c.v_double, c.v_string, c.quality, c.timestamp
FROM address_nodes n LEFT JOIN current_values c ON c.node_id = n.nodeid
WHERE n.nodeclass = 2 AND (n.accesslevel & 2) <> 0
