WITH RECURSIVE successors AS (
    SELECT old_slug, new_slug FROM slug_renames WHERE new_slug != old_slug
    QUALIFY row_number() OVER (PARTITION BY old_slug ORDER BY renamed_at DESC, rename_id DESC) = 1
), walks AS (
    SELECT old_slug AS slug, new_slug AS reached, [old_slug] AS visited FROM successors
    UNION ALL
    SELECT slug, new_slug, list_append(visited, reached) FROM walks JOIN successors ON old_slug = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT * FROM walks ANTI JOIN successors ON old_slug = reached
)
SELECT old_slug AS slug, reached AS final_slug, len(visited) AS hops, reached IS NULL AS loops
FROM successors LEFT JOIN ends ON ends.slug = old_slug
