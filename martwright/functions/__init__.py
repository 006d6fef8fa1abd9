"""Column expressions shared by the operators (all JVM-side built-ins)."""

from martwright.functions.columns import (
    REPRESENTATIVE_FIELDS,
    as_of_midnight,
    date_key,
    day_of_week_sunday_zero,
    failure_rate,
    is_blank,
    is_invalid_revenue,
    is_valid_sale,
    representative,
    run_id,
)
