WITH points AS MATERIALIZED {{assigned}},
zones AS MATERIALIZED {{zone_summary}}
SELECT detection_id, longitude, latitude, zone_id, name,
       longitude BETWEEN -75 AND -28 AND latitude BETWEEN -35 AND 6 AS in_view
FROM points JOIN zones USING (zone_id)
