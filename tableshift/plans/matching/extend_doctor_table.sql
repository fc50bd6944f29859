WITH unlinked AS (
    SELECT upper(trim(doctor_name, ' ')) AS name, count(DISTINCT change_seq) AS changes
    FROM consultation_changes
    WHERE op <> 'DELETE' AND doctor_id IS NULL AND trim(doctor_name, ' ') <> ''
    GROUP BY ALL
), consultations AS (
    -- The unknown names stand in for the consultations from which doctors are first built.
    SELECT name AS doctor_name
    FROM unlinked ANTI JOIN live_doctors
      ON trim(last_name, ' ') <> '' AND contains(name, upper(trim(last_name, ' ')))
), added AS (
    SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM live_doctors) AS id)
    FROM (${expand_doctors})
)
SELECT added.* EXCLUDE (source_name) REPLACE (printf('%011d', id) AS rpps_number), changes
FROM added JOIN unlinked ON name = source_name
