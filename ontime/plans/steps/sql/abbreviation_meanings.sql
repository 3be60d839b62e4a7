-- uses: zone_resolution
SELECT abbrev, zone_id, count(*) AS airports, sum(uses)::BIGINT AS uses FROM zone_resolution GROUP BY abbrev, zone_id
