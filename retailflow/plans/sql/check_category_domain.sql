WITH expected(category) AS (VALUES ('Electronics'), ('Apparel'), ('Home'), ('Sports'), ('Food')),
missing AS (SELECT count(*) AS n FROM expected WHERE category NOT IN (SELECT category FROM @sales_by_dim@ x WHERE category IS NOT NULL))
SELECT 'expected_categories_present' AS check_name, n = 0 AS passed, n::DOUBLE AS measured FROM missing
