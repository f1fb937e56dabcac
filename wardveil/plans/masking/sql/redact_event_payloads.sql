SELECT event_id, db_name, category, event_time,
       if(db_name = 'erp' AND category = 'sale_order',
          regexp_replace(payload, '("customerId"\s*:\s*)"([^"\\]|\\.)*"', '\1"XXX123456"', 'gs'),
          payload) AS payload
FROM event_records
