SELECT check_name, severity, observed::BIGINT AS observed,
       observed BETWEEN at_least AND coalesce(at_most, observed) AS passed
FROM checks
