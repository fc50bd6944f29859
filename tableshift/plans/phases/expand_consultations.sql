WITH doctors AS (
    ${expand_doctors}
), links AS (
    SELECT spelling.source_name AS doctor_name, min(doctor.id) AS doctor_id
    FROM (SELECT source_name, upper(trim(source_name, ' ')) AS name FROM doctors) spelling
    JOIN (SELECT id, upper(last_name) AS surname FROM doctors WHERE last_name <> '') doctor
      ON contains(spelling.name, doctor.surname)
    GROUP BY ALL
)
SELECT c.*, doctor_id FROM consultations c LEFT JOIN links USING (doctor_name)
