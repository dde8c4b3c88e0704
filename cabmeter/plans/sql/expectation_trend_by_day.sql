, exp AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
                            '[{"name": "VARCHAR", "dataset": "VARCHAR", "passed_records": "BIGINT", "failed_records": "BIGINT"}]')) AS e
    FROM valid_flow_details
)
SELECT day, e.dataset AS dataset, e.name AS expectation, sum(e.passed_records) AS passed_records,
       sum(e.failed_records) AS failed_records,
       CASE WHEN sum(e.passed_records) + sum(e.failed_records) <> 0
            THEN sum(e.failed_records) / (sum(e.passed_records) + sum(e.failed_records)) END AS fail_rate
FROM exp GROUP BY ALL
