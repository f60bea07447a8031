SELECT * FROM ${catalog_rules} WHERE catalog = 'STANDARD_DELIVERY'
