-- One row per report row and edge at which both sides have a valid clock.
SELECT * FROM (
    SELECT day, unnest(['open', 'close']) AS edge, unnest([open_diff, close_diff]) AS diff_minutes
    FROM ${labelled_windows})
WHERE diff_minutes IS NOT NULL
