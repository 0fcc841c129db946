-- The checks, summed up per model.
SELECT
    model, count(*)::INT AS checks, count_if(failures > 0)::INT AS failed_checks, sum(failures)::BIGINT AS failures,
    IF(sum(failures) = 0, 'pass', 'fail') AS status
FROM ${all_checks} GROUP BY model
