-- The rows, carts and leading revenue figure of the ten reports.
WITH reports(report_name, row_count, carts, revenue) AS (
    SELECT 'executive_summary', count(*), sum(total_carts), sum(total_revenue)
        FROM ${executive_summary}
    UNION ALL SELECT 'daily_trend', count(*), sum(total_carts), sum(daily_revenue)
        FROM ${daily_trend}
    UNION ALL SELECT 'abandonment_reason_breakdown', count(*), sum(abandoned_carts), sum(lost_revenue)
        FROM ${abandonment_reason_breakdown}
    UNION ALL SELECT 'device_performance', count(*), sum(total_carts), sum(total_revenue)
        FROM ${device_performance}
    UNION ALL SELECT 'category_report', count(*), sum(total_carts), sum(total_revenue)
        FROM ${category_report}
    UNION ALL SELECT 'hourly_performance', count(*), sum(total_carts), sum(revenue)
        FROM ${hourly_performance}
    UNION ALL SELECT 'demographics_performance', count(*), sum(total_carts), sum(total_revenue)
        FROM ${demographics_performance}
    UNION ALL SELECT 'cart_size_analysis', count(*), sum(total_carts), sum(total_revenue)
        FROM ${cart_size_analysis}
    UNION ALL SELECT 'revenue_recovery_opportunities', count(*), sum(abandoned_carts), sum(total_recoverable_revenue)
        FROM ${revenue_recovery_opportunities}
    UNION ALL SELECT 'session_duration_impact', count(*), sum(total_carts), sum(total_revenue)
        FROM ${session_duration_impact}
)
SELECT report_name, row_count, ifnull(carts, 0)::BIGINT AS carts, ifnull(revenue, 0)::DECIMAL(38, 2) AS revenue
FROM reports
