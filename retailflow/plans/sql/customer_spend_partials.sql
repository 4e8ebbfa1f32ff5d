SELECT customer_id, commit_day, delta::DOUBLE AS spend_delta, changes
FROM @customer_spend_partials_exact@ x
