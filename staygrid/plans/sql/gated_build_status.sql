-- Each model's outcome when a failed check stops everything after it.
WITH outcomes AS MATERIALIZED (
    SELECT model, chain, step, row_count, count(*) FILTER (NOT passed)::INTEGER AS failed_checks
    FROM {model_list} JOIN {run_all_models} USING (model) JOIN {quality_report} USING (model)
    GROUP BY ALL
), gated AS (
    SELECT *, EXISTS (
        FROM outcomes AS earlier
        WHERE earlier.failed_checks > 0 AND earlier.step < own.step AND own.chain IN (earlier.chain, 'all')
    ) AS is_skipped
    FROM outcomes AS own
)
SELECT model, CASE WHEN is_skipped THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(is_skipped, NULL, row_count) AS row_count, if(is_skipped, NULL, failed_checks) AS failed_checks
FROM gated
