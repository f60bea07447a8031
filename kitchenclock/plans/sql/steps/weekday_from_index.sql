SELECT flag_no, day, count(*) AS windows FROM ${active_flags} GROUP BY ALL
