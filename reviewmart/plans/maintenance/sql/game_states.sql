-- uses: entries, complete_changes
SELECT app_id AS appid, name, developers, categories, genres, NULL::TIMESTAMP AS changed_at FROM entries
UNION ALL
SELECT appid, name, developers, categories, genres, changed_at
FROM complete_changes
QUALIFY row_number() OVER (PARTITION BY appid, changed_at ORDER BY row_no DESC) = 1
