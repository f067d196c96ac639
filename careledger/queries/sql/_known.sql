SELECT map(list(field_name), list(accepted)) AS known
FROM (SELECT field_name, list(known_value) AS accepted FROM category_domains GROUP BY field_name)
