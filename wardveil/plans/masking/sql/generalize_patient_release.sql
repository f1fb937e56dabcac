WITH patient AS (
    SELECT person_id, gender, year(birthdate)::INT AS year, (year // 10 * 10)::INT AS decade,
           nullif(lower(trim(home.district, ' ')), '') AS district,
           nullif(lower(trim(home.province, ' ')), '') AS province
    FROM (SELECT *, [a FOR a IN addresses IF a.preferred = 1][1] AS home FROM person)
    WHERE is_patient
),
l0 AS (SELECT *, count(*) OVER (PARTITION BY gender, year, district) AS n0 FROM patient),
l1 AS (SELECT *, count(*) OVER (PARTITION BY gender, decade, district) AS n1 FROM l0 WHERE n0 < 5),
l2 AS (SELECT *, count(*) OVER (PARTITION BY gender, decade, province) AS n2 FROM l1 WHERE n1 < 5),
l3 AS (SELECT *, count(*) OVER (PARTITION BY gender, decade) AS n3 FROM l2 WHERE n2 < 5)
SELECT person_id, 0 AS release_level, gender, year AS birth_from, district AS region, n0 AS group_size
FROM l0 WHERE n0 >= 5
UNION ALL SELECT person_id, 1, gender, decade, district, n1 FROM l1 WHERE n1 >= 5
UNION ALL SELECT person_id, 2, gender, decade, province, n2 FROM l2 WHERE n2 >= 5
UNION ALL SELECT person_id, 3, gender, decade, NULL, n3 FROM l3 WHERE n3 >= 5
UNION ALL SELECT person_id, 4, NULL, NULL, NULL, NULL FROM l3 WHERE n3 < 5
