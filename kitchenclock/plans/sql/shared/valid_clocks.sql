-- Every way to write a valid clock, with its minutes since midnight.
SELECT DISTINCT
    unnest([printf(form, m // 60, m % 60) FOR form IN ['%d:%d', '%02d:%d', '%d:%02d', '%02d:%02d']]) AS clock,
    m::INT AS minutes
FROM range(1440) t(m)
