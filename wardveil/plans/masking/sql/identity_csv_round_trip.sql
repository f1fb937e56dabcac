SELECT person_name_id, nullif(uuid, '\N') AS uuid, nullif(given_name, '\N') AS given_name,
       nullif(middle_name, '\N') AS middle_name, nullif(family_name, '\N') AS family_name,
       birthdate, death_date::DATE AS death_date, nullif(gender, '\N') AS gender
FROM person_name
JOIN person USING (person_id)
