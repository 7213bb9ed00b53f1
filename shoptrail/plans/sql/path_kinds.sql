-- Every path with its lower-cased form, its type and its funnel stage.
SELECT page_url_path,
       translate(page_url_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS folded,
       folded LIKE '/product_%' AS is_product,
       if(is_product, 'product', folded[2:]) AS page_type,
       if(is_product OR folded IN ('/home', '/cart', '/payment', '/confirmation'),
          page_type, 'other') AS stage
FROM (SELECT coalesce(page_url_path, '') AS page_url_path FROM raw_location_events UNION SELECT '')
