"""DuckDB reference SQL for the roster queries."""

from tidemark.sources.records import HERO_FIELDS
from tidemark.sources.sql import HEROES_CTE, encode_json, to_utc

HERO_DEPARTMENT_ROUTING = f"""
WITH {HEROES_CTE}
SELECT msg_id, department || '_heroes' AS topic, hero_id AS out_key,
       {encode_json(HERO_FIELDS)} AS out_value
FROM heroes WHERE department IN ('Marvel', 'DC')"""

HERO_CURRENT_ROSTER = f"""
WITH {HEROES_CTE}
SELECT msg_key, msg_id, hero_name, age, department, admission_year
FROM heroes WHERE msg_key IS NOT NULL AND (payload IS NULL OR document IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY arrived_at DESC, msg_id DESC) = 1
    AND payload IS NOT NULL"""

HERO_SCHEMA_CONFORMANCE = f"""
WITH {HEROES_CTE},
fields AS (SELECT unnest(['Id', 'Name', 'Age', 'DeptName', 'YearOfAdmission']) AS field_name),
typed AS (
    SELECT field_name, document, json_type(document, field_name) AS kind,
           CASE WHEN field_name IN ('Age', 'YearOfAdmission')
                THEN kind IN ('BIGINT', 'UBIGINT')
                     AND try_cast(document ->> field_name AS INTEGER) IS NOT NULL
                ELSE kind = 'VARCHAR' END AS fits
    FROM fields LEFT JOIN heroes ON document IS NOT NULL)
SELECT field_name, count(*) FILTER (fits) AS n_ok,
       count(document) FILTER (kind IS NULL) AS n_missing,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind <> 'NULL' AND NOT fits) AS n_mistyped
FROM typed GROUP BY field_name"""

HERO_DEPARTMENT_HEADCOUNT = f"""
WITH {HEROES_CTE},
batches AS (
    SELECT {to_utc("arrived_at")}::DATE AS batch_day, lead(batch_day) OVER (ORDER BY batch_day) AS next
    FROM heroes GROUP BY batch_day),
members AS (
    SELECT batch_day, next, msg_key, department, age
    FROM batches JOIN heroes ON {to_utc("arrived_at")}::DATE <= batch_day
    WHERE msg_key IS NOT NULL AND (payload IS NULL OR document IS NOT NULL)
    QUALIFY payload IS NOT NULL AND row_number() OVER (
        PARTITION BY batch_day, msg_key ORDER BY arrived_at DESC, msg_id DESC) = 1),
around AS (
    SELECT batch_day, department, max(age) AS age,
           bool_or(after) AS is_in, bool_or(NOT after) AS was_in
    FROM (SELECT batch_day, msg_key, department, age, true AS after FROM members
          UNION ALL SELECT next, msg_key, department, NULL, false FROM members WHERE next NOTNULL)
    GROUP BY batch_day, department, msg_key)
SELECT batch_day, department, count(*) FILTER (is_in) AS n_members,
       count(*) FILTER (NOT was_in) AS n_joined, count(*) FILTER (NOT is_in) AS n_left,
       avg(age) AS mean_age
FROM around GROUP BY ALL"""
