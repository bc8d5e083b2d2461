-- The times in "instants" that pass a 200 ms gate. After a quiet gap the next one always passes.
hops AS MATERIALIZED (
    SELECT
        here.moment,
        there.moment AS next_moment,
        here.moment < lag(here.moment) OVER (ORDER BY here.moment) + INTERVAL 200 MILLISECOND
            AS crowded
    FROM instants AS here
    ASOF LEFT JOIN instants AS there ON here.moment + INTERVAL 200 MILLISECOND <= there.moment
),
gate AS (
    SELECT moment, next_moment FROM hops WHERE crowded IS NOT TRUE
    UNION ALL
    SELECT hops.moment, hops.next_moment
    FROM gate JOIN hops ON hops.moment = gate.next_moment AND hops.crowded
)
