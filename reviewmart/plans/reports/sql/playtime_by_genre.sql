-- uses: dashboard_extract
SELECT ltrim(piece, ' ') AS subgenre_name, avg(playtime_forever) AS avg_playtime_per_subgenre
FROM (SELECT unnest(string_split(genre, ',')) AS piece, playtime_forever FROM dashboard_extract)
GROUP BY ALL
