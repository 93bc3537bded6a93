SELECT outcome, count(*) AS checks FROM ${validate_warehouse} GROUP BY 1
