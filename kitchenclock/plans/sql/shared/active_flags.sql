-- Every truthy day flag of every complete block, with its weekday.
SELECT flags.*, day
FROM (
    SELECT b.* EXCLUDE (block), f.key::INT AS flag_no
    FROM ${block_nodes} b, json_each(b.block, '$.daysBitArray') f
    WHERE has_times AND flags IS NOT NULL AND f.value::VARCHAR NOT IN ${falsy_json}) flags
LEFT JOIN ${weekdays} ON day_index = flag_no
