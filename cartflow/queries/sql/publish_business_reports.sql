-- The rows and carts of the ten reports.
SELECT * EXCLUDE (revenue) FROM ${report_totals}
