"""DuckDB reference SQL for the exact word count queries."""

from tidemark.sources.sql import TEXT_WORDS_CTE, to_utc

RUNNING_WORD_COUNT = (
    f"WITH {TEXT_WORDS_CTE} SELECT word, count(*) AS n FROM text_words GROUP BY word"
)

WORD_COUNT_SNAPSHOTS = f"""
WITH {TEXT_WORDS_CTE},
batches AS (SELECT DISTINCT {to_utc("arrived_at")}::DATE AS batch_day FROM text_lines)
SELECT batch_day, word, count(*) AS n
FROM batches JOIN text_words ON arrived_at::DATE <= batch_day GROUP BY ALL"""

WORD_CHANGELOG_COMPACTION = f"""
WITH {TEXT_WORDS_CTE}
SELECT arrived_at::DATE AS batch_day, word, (sum(count(*)) OVER changes)::BIGINT AS n
FROM text_words GROUP BY batch_day, word WINDOW changes AS (PARTITION BY word ORDER BY batch_day)
QUALIFY coalesce(lead(batch_day) OVER changes >= '2025-03-09', true)"""
