-- uses: clean_permits
SELECT * FROM clean_permits
