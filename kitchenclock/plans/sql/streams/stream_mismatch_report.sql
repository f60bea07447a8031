SELECT slug, brand, sum(COLUMNS('_rows$'))::BIGINT
FROM ${label_flags}
WHERE slug IS NOT NULL AND brand IS NOT NULL
GROUP BY ALL
