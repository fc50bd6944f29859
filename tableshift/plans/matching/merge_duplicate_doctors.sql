WITH named AS (
    SELECT id, upper(trim(first_name, ' ')) AS given, upper(trim(last_name, ' ')) AS surname,
           (SELECT count(*) FROM live_consultations WHERE doctor_id = d.id) AS consultations_before
    FROM live_doctors d
), merged AS (
    SELECT id,
           if(
               given IN ('', 'UNKNOWN') OR surname = '',
               id,
               min(id) OVER (PARTITION BY given, surname)
           ) AS survivor_id,
           consultations_before
    FROM named
)
SELECT *,
       if(id = survivor_id, sum(consultations_before) OVER (PARTITION BY survivor_id), 0)::BIGINT
           AS consultations_after
FROM merged
