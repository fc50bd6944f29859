SELECT row_number() OVER (ORDER BY last_name, first_name, id) AS ordinal,
       * EXCLUDE (email, created_at)
FROM live_doctors
