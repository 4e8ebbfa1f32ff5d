SELECT id, seq, customer_id, status, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, seq DESC) AS rn
  FROM @unwrap_envelope@ u) WHERE rn = 1
