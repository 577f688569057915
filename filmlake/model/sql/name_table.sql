SELECT regexp_replace(nconst, '[^0-9]', '', 'g') AS name_id, primaryname AS name,
       birthyear AS birth_year, deathyear AS death_year
FROM name_basics
