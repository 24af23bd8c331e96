"""DuckDB reference SQL for which models get trained. Fitted parameters can't be derived in SQL."""

from syncwatch.queries.common_sql import AS_OF, FACTS

_EARLIER_TRAINING_TIME = "TIMESTAMPTZ '2025-02-01 02:00:00+00'"


def _training_groups_sql(training_time: str, condition: str = "true") -> str:
    return f"""
    WITH recent AS (
        SELECT * FROM ({FACTS}) WHERE sync_time >= {training_time} - INTERVAL 90 DAY AND {condition}
    )
    SELECT 'forest' AS model_type, connector_id, table_name, count(*) AS samples,
           max(sync_time) AS last_sync_time
    FROM recent GROUP BY connector_id, table_name
    UNION ALL
    SELECT 'forecast', connector_id, '', count(DISTINCT sync_time), max(sync_time)
    FROM recent GROUP BY connector_id
    """


def _trained_models_sql(training_time: str) -> str:
    groups_query = _training_groups_sql(training_time, f"sync_time < {training_time}")
    return f"SELECT *, {training_time} AS trained_at FROM ({groups_query}) WHERE samples >= 30"


DAILY_TRAINING_JOB = f"""
SELECT *, if(samples >= 30, 'trained', 'skipped') AS outcome,
       if(samples >= 30, {AS_OF}, NULL) AS trained_at
FROM ({_training_groups_sql(AS_OF)})
"""

TRAINING_SUMMARY = f"""
SELECT model_type, count(trained_at) AS trained, count(*) - trained AS skipped,
       coalesce(sum(samples) FILTER (outcome = 'trained'), 0)::BIGINT AS samples
FROM ({DAILY_TRAINING_JOB}) GROUP BY model_type
"""

MODEL_STORE_REFRESH = f"""
SELECT model_type, connector_id, table_name, trained_at, samples, last_sync_time,
       CASE WHEN count(*) OVER model = 2 THEN 'replaced'
            WHEN trained_at = {AS_OF} THEN 'added' ELSE 'kept' END AS store_action
FROM ({_trained_models_sql(_EARLIER_TRAINING_TIME)} UNION ALL {_trained_models_sql(AS_OF)})
WINDOW model AS (PARTITION BY model_type, connector_id, table_name)
QUALIFY trained_at = max(trained_at) OVER model
"""
