SELECT expectation, violations = 0 AS success, violations, severity FROM inventory_checks ORDER BY k
