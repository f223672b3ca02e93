-- Flat archive rows as typed events, JSON array text parsed back into records.
SELECT timezone('UTC', timestamp) AS ts, src_ip, dst_ip, protocol, is_query = 1 AS is_query,
       is_response = 1 AS is_response, domain, record_type, record_type_code, dns_id, opcode, rcode,
       from_json(queries, '[{"domain": "VARCHAR", "type": "VARCHAR", "type_code": "INTEGER"}]') AS queries,
       from_json(answers, '[{"domain": "VARCHAR", "type": "VARCHAR", "type_code": "INTEGER", "data": "VARCHAR"}]') AS answers
FROM dns_archive
