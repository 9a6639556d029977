-- uses: csv_loadable_rows
SELECT row_no,
       cell['appid']::BIGINT AS appid,
       cell['name'] AS name,
       cell['developers'] AS developers,
       cell['categories'] AS categories,
       cell['genres'] AS genres,
       cell['price']::DOUBLE AS price,
       cell['about_the_game'] AS about_the_game
FROM csv_loadable_rows
WHERE source = 'catalog_csv'
