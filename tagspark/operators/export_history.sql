-- Every stored sample as number, RFC 3339 text and epoch seconds.
SELECT node_id,
       CASE WHEN value_type IN ('String', 'Null') THEN 'nan'::DOUBLE
            ELSE coalesce(v_bool::INT::DOUBLE, v_int::DOUBLE, v_double) END AS value,
       quality,
       strftime(make_timestamp(epoch_us(timestamp)), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(timestamp) % 1000000 = 0 THEN ''
                 WHEN epoch_us(timestamp) % 1000 = 0 THEN '.' || lpad((epoch_us(timestamp) % 1000000 // 1000)::VARCHAR, 3, '0')
                 ELSE '.' || lpad((epoch_us(timestamp) % 1000000)::VARCHAR, 6, '0') END || '+00:00' AS timestamp,
       epoch_us(timestamp) / 1e6 AS epoch_seconds
FROM tag_samples
