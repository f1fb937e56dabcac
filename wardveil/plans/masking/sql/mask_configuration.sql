SELECT entity, row_id,
       CASE entity WHEN 'location' THEN 'Location-' || row_id
                   WHEN 'mail_alias' THEN 'alias-' || row_id
                   WHEN 'company' THEN 'Hospital'
                   ELSE entry_name END AS entry_name,
       CASE WHEN entity <> 'global_property' THEN entry_value
            WHEN ends_with(lower(entry_name), '.username') THEN 'admin'
            WHEN ends_with(lower(entry_name), '.password') THEN 'test'
            ELSE entry_value END AS entry_value
FROM master_data
