SELECT slug, brand FROM ${listed_fetches} WHERE usable GROUP BY ALL HAVING count(DISTINCT feed) = 2
