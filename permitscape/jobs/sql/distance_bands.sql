SELECT *
FROM (VALUES
    (1, '<400m', '-inf'::DOUBLE, 400), (2, '400–800m', 400, 800), (3, '800–1500m', 800, 1500),
    (4, '>1500m', 1500, 'inf'::DOUBLE)
) AS bands(band_no, band, above, up_to)
