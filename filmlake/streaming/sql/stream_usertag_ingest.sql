-- uses: usertag_table
SELECT * FROM usertag_table
