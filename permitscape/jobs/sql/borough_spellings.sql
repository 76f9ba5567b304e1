SELECT unnest([upper(name), abbreviation]) AS spelling, name, code
FROM (VALUES
    (1, 'Manhattan', 'MN'), (2, 'Bronx', 'BX'), (3, 'Brooklyn', 'BK'), (4, 'Queens', 'QN'),
    (5, 'Staten Island', 'SI')
) AS boroughs(code, name, abbreviation)
