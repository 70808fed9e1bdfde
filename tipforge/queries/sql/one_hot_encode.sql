-- Every trip's filled flag and its indicators over the training values.
SELECT record_no, category, [(flag = category)::DOUBLE FOR flag IN vocabulary] AS onehot
FROM (
    SELECT record_no,
           coalesce(store_and_fwd_flag,
                    (SELECT flag FROM training_flags ORDER BY occurrences DESC, flag LIMIT 1))
               AS category,
           (SELECT coalesce(list(flag ORDER BY flag), []) FROM training_flags) AS vocabulary
    FROM trips
)
