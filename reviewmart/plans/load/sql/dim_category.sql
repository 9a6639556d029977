-- uses: list_members
SELECT id, name FROM list_members WHERE list_column = 'categories'
