-- uses: unrepeated_catalog
SELECT row_no, appid, name, categories, developers, genres FROM unrepeated_catalog
