SELECT
    model, row_count,
    count(*) AS test_count,
    count(*) FILTER (NOT passed) AS failed_tests,
    CAST(sum(failures) AS BIGINT) AS failures,
    bool_and(bool_and(passed)) OVER () AS run_passed
FROM build_models
JOIN quality_test_suite USING (model)
GROUP BY model, row_count
