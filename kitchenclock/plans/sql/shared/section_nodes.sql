SELECT m.* EXCLUDE (menu), s.key::INT AS section_no, s.value AS section
FROM ${menu_nodes} m, json_each(m.menu, '$.sections') s
WHERE json_type(m.menu, '$.sections') = 'ARRAY'
