SELECT hs2, list_sort(list(dollars)) FROM lines WHERE hs2 NOTNULL AND dollars NOTNULL GROUP BY ALL
