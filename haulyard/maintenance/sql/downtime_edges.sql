-- The spells cut at UTC midnights, each piece as a step up at its start and down at its end.
WITH spells AS (
    SELECT *, started_at AT TIME ZONE 'UTC' AS opens, ended_at AT TIME ZONE 'UTC' AS closes
    FROM downtime_spells
),
pieces AS (
    SELECT *, unnest(range(opens::DATE::TIMESTAMP, closes, INTERVAL 1 DAY)) AS midnight FROM spells
)
SELECT truck_id, midnight::DATE AS date_key, site_id, cause, is_planned, spell_id, started_at,
       weather_condition, unnest([1, -1]) AS step,
       epoch_us(unnest([greatest(opens, midnight), least(closes, midnight + INTERVAL 1 DAY)])) AS t
FROM pieces
