SELECT expectation, violations = 0 AS success, violations, severity FROM catalog_checks ORDER BY k
