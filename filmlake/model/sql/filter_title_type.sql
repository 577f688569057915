SELECT * FROM title_basics WHERE titletype = 'movie'
