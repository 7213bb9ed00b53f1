-- The four archives of a complete folder.
SELECT unnest(['browser', 'device', 'geo', 'location']) || '_events.jsonl.zip' AS file_name
