-- The delivered records by table and fault.
SELECT source_table, rejected_reason, count(*) AS record_count FROM {csv_verdicts} GROUP BY ALL
