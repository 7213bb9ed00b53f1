-- What the path of every landed file says.
WITH parsed AS (
    SELECT path,
           regexp_extract(
               path, '(?s)^(.*)(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/([\p{L}\p{Nd}_.]+)$',
               ['root', 'folder', 'name']) AS part,
           try_strptime(part['folder'], 'year=%Y/month=%m/day=%d/hour=%H') AS batch,
           coalesce(year(batch) > 0, false) AS valid
    FROM feed_archives
)
SELECT path, valid, if(valid, part.root, NULL) AS root, if(valid, batch, NULL) AS file_key_date,
       if(valid, part.name, NULL) AS file_name
FROM parsed
