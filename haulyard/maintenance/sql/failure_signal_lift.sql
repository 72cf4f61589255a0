-- How strongly each fault code and each symptom points to each failure type.
WITH typed AS (
    SELECT event_id, failure_type, fault_codes, symptoms, try_cast(symptoms AS JSON) AS parsed,
           count(*) OVER (PARTITION BY failure_type) / count(*) OVER () AS usual_share
    FROM failure_events
    WHERE failure_type IS NOT NULL
),
signals AS (
    SELECT *, 'fault_code' AS signal_kind, unnest(fault_codes) AS signal FROM typed
    UNION ALL
    SELECT *, 'symptom',
           unnest(if(json_type(parsed) = 'ARRAY'
                         AND list_has_all(['VARCHAR'], json_type(parsed, '$[*]')),
                     parsed ->> '$[*]', [symptoms]))
    FROM typed
),
counts AS (
    SELECT signal_kind, signal, failure_type, usual_share, count(DISTINCT event_id) AS failure_count
    FROM signals
    WHERE signal IS NOT NULL
    GROUP BY ALL
)
SELECT signal_kind, signal, failure_type, failure_count,
       failure_count / sum(failure_count) OVER (PARTITION BY signal_kind, signal) AS confidence,
       confidence / usual_share AS lift
FROM counts
