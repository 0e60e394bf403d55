SELECT hs2, coalesce(sum(dollars), 0) / (SELECT count(*) - 6 FROM months)
FROM lines NATURAL JOIN months
WHERE months_back >= 6 AND hs2 NOTNULL
GROUP BY hs2
