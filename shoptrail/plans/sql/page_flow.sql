-- Moves between paths.
-- uses: clean_trail
SELECT *, moves / sum(moves) OVER (PARTITION BY from_path) AS share
FROM (SELECT page_url_path AS from_path, to_path, count(*) AS moves
      FROM clean_trail
      WHERE to_path IS NOT NULL
      GROUP BY ALL)
