WITH spelling AS (
    SELECT trim(unnest([given_name, middle_name, family_name]), ' ') AS name FROM person_name
),
entry AS (
    SELECT min(name) AS pool_name FROM spelling WHERE name <> '' GROUP BY lower(name)
)
SELECT pool_name, row_number() OVER (ORDER BY pool_name) AS rid FROM entry
