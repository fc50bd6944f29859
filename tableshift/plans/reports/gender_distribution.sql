WITH codes (code, label) AS (
    VALUES ('M', 'Masculin'), ('F', 'Féminin'), ('NB', 'Non-binaire'), ('U', 'Non renseigné')
)
SELECT coalesce(code, gender_new) AS code, label, count(id) AS patient_count
FROM codes FULL JOIN live_patients ON gender_new = code
GROUP BY ALL
