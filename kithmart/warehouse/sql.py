"""DuckDB reference SQL for the expected results of this package's queries."""

from kithmart.sources.sql import (
    ACTIVITY_CTE_TEMPLATE,
    VALID_ROWS_CTES,
    union_over_tables,
)

INIT_WAREHOUSE_SQL = f"""
{union_over_tables("SELECT 'raw' AS layer, '{table}' AS table_name, count(*) AS row_count FROM raw_{table}")}
UNION ALL {union_over_tables("SELECT 'dds', '{table}', 0")}
UNION ALL SELECT 'raw', 'processed_objects', 0
UNION ALL SELECT 'data_mart',
    unnest(['daily_platform_stats', 'community_daily_stats', 'social_graph_stats', 'social_user_centrality']), 0
"""

CLUSTERED_ACTIVITY_WRITE_SQL = f"""
WITH {VALID_ROWS_CTES}, {ACTIVITY_CTE_TEMPLATE.format("")}
SELECT kind, event_id, user_id, created_at, created_at::DATE AS dt, strftime(created_at, '%Y%m')::INTEGER AS month_key
FROM activity
"""

EXTERNAL_DATABASE_COPY_SQL = (
    "SELECT raw_id, post_id, user_id, text, created_at FROM raw_posts"
)
