-- Outages and downtime per truck; spells that overlap or touch form one outage.
WITH instants AS (
    SELECT truck_id, t, lead(t) OVER w - t AS stretch, sum(sum(step)) OVER w AS lasting,
           sum(sum(if(is_planned, 0, step))) OVER w AS lasting_unplanned
    FROM downtime_edges
    GROUP BY truck_id, t
    WINDOW w AS (PARTITION BY truck_id ORDER BY t)
),
numbered AS (
    SELECT *, count(*) FILTER (lasting = 0) OVER (PARTITION BY truck_id ORDER BY t) AS outage
    FROM instants
),
outages AS (
    SELECT truck_id, sum(stretch) / 3.6e9 AS hours,
           sum(if(lasting_unplanned > 0, stretch, 0)) / 3.6e9 AS unplanned
    FROM numbered
    WHERE lasting > 0
    GROUP BY truck_id, outage
)
SELECT truck_id, spell_count, count(*) AS outage_count, max(hours) AS longest_outage_hours,
       sum(hours) AS total_downtime_hours, sum(unplanned) AS unplanned_downtime_hours,
       100 * sum(unplanned) / sum(hours) AS unplanned_pct
FROM outages
JOIN (SELECT truck_id, count(*) AS spell_count FROM downtime_spells GROUP BY ALL) USING (truck_id)
GROUP BY ALL
