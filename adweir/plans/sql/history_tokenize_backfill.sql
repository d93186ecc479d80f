WITH pads AS (
    SELECT xor(block::BIT, unhex(repeat('36', 64))::BIT)::BLOB AS inner_pad,
           xor(block::BIT, unhex(repeat('5c', 64))::BIT)::BLOB AS outer_pad
    FROM (SELECT unhex(rpad(hex('test-key'), 128, '0')) AS block)
), tokens AS (
    SELECT clear, sha256(outer_pad || unhex(sha256(inner_pad || encode(clear)))) AS token
    FROM (SELECT salesperson AS clear FROM ad_history UNION SELECT salesperson_id FROM ad_history), pads
    WHERE NOT regexp_full_match(clear, '([0-9a-f]{64})?')
)
SELECT insert_id, source_system, coalesce(by_name.token, salesperson) AS salesperson,
       coalesce(by_id.token, salesperson_id) AS salesperson_id
FROM ad_history
LEFT JOIN tokens by_name ON by_name.clear = ad_history.salesperson
LEFT JOIN tokens by_id ON by_id.clear = ad_history.salesperson_id
