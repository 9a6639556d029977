SELECT * FROM game_catalog WHERE COLUMNS(*) IS NOT NULL AND price::TEXT NOT LIKE '%nan'
