SELECT id,
       first_value(id) OVER (PARTITION BY cluster_id ORDER BY refused, id) AS survivor_id,
       (SELECT count(*) FROM consultations WHERE patient_id = rated.id) AS consultations_moved
FROM (
    SELECT *, id NOT IN (${loadable_patients}) AS refused FROM (${cluster_duplicate_patients})
) rated
QUALIFY id <> survivor_id
