SELECT credit.ordering, credit.nconst, primaryname, primarytitle, directors, link.movieid, film.title AS site_title
FROM title_principals AS credit
LEFT JOIN name_basics AS person ON person.nconst = credit.nconst
LEFT JOIN title_basics AS listed ON listed.tconst = credit.tconst
LEFT JOIN title_crew AS crew ON crew.tconst = credit.tconst
LEFT JOIN site_links AS link ON link.imdbid = regexp_replace(credit.tconst, '[^0-9]', '', 'g')
LEFT JOIN site_movies AS film ON film.movieid = link.movieid
WHERE credit.tconst = 'tt0000001' AND category = 'director'
