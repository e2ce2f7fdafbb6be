"""DuckDB reference SQL for the tick queries."""

from tidemark.sources.sql import to_utc

TICK_DERIVED_COLUMNS = f"""
SELECT tick_no, {to_utc("tick_time")} AS tick_time,
       try(tick_no * 2) AS double_value, try(tick_no * 3) AS triple_value
FROM counter_ticks"""

TICK_FANOUT = """
SELECT 'table' AS sink, tick_no::VARCHAR AS out_key, try(tick_no * 2)::VARCHAR AS out_value
FROM counter_ticks
UNION ALL SELECT 'topic', tick_no::VARCHAR, try(tick_no * 3)::VARCHAR FROM counter_ticks"""
