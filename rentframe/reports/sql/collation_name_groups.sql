SELECT min(renter.last_name) AS last_name, count(*) AS customers, count(DISTINCT renter.last_name) AS spellings
FROM renter
GROUP BY strip_accents(lower(renter.last_name))
