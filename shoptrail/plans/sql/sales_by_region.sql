-- Sessions and sales per town.
-- uses: session_sales
SELECT *, (rank() OVER (PARTITION BY geo_country ORDER BY orders DESC))::INT AS country_rank
FROM (SELECT geo_country, geo_region_name, count(*) AS sessions,
             sum(orders)::BIGINT AS orders, sum(items)::BIGINT AS items
      FROM session_sales
      GROUP BY ALL)
