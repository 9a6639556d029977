-- uses: dashboard_extract
SELECT ltrim(piece, ' ') AS subcategory_name, avg(playtime_forever) AS avg_playtime_per_subcategory
FROM (SELECT unnest(string_split(category, ',')) AS piece, playtime_forever FROM dashboard_extract)
GROUP BY ALL
