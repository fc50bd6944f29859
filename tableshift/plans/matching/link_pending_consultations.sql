SELECT c.id, doctor_name, min(d.id) AS doctor_id, count(d.id) AS candidates
FROM (SELECT *, upper(trim(doctor_name, ' ')) AS name FROM live_consultations) c
LEFT JOIN (SELECT id, upper(trim(last_name, ' ')) AS surname FROM live_doctors) d
  ON surname <> '' AND contains(name, surname)
WHERE c.doctor_id IS NULL
GROUP BY ALL
