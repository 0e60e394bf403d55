-- The held-out lines, and their median log error when all are valued at the training lines' median price.
WITH dated AS (FROM lines NATURAL JOIN months WHERE quantity > 0)
SELECT count(*), median(abs(ln(quantity / if(dollars > 0, dollars, NULL) *
       (SELECT median(dollars / quantity) FROM dated WHERE months_back >= 3 AND dollars > 0))))
FROM dated
WHERE months_back < 3
