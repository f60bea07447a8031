SELECT * FROM ${distinct_fetches} WHERE slug IS NOT NULL AND brand IS NOT NULL
