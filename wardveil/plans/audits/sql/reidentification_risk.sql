SELECT gender, year(birthdate)::INT AS birth_year,
       nullif(lower(trim([a.district FOR a IN addresses IF a.preferred = 1][1], ' ')), '')
           AS district,
       count(*) AS patients, 1 / count(*) AS risk, count(*) < 5 AS at_risk
FROM person
WHERE is_patient
GROUP BY ALL
