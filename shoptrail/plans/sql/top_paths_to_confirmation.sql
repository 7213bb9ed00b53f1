-- The twenty most common routes to a first confirmation.
-- uses: clean_trail
SELECT route, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT string_agg(stage, '>' ORDER BY rnk) AS route
      FROM clean_trail
      WHERE earlier_confirmations = 0 AND (stage = 'confirmation' OR stage <> next_stage)
      GROUP BY click_id
      HAVING bool_or(stage = 'confirmation'))
GROUP BY route
ORDER BY sessions DESC, route
LIMIT 20
