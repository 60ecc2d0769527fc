SELECT expectation, violations = 0 AS success, violations, severity FROM sales_checks ORDER BY k
