SELECT stoppage.place AS Station,
       count(DISTINCT stoppage.moment) AS stoppages,
       count(*) FILTER (road.moment >= stoppage.moment) AS road_after,
       count(*) FILTER (road.moment < stoppage.moment) AS road_before,
       CAST(coalesce(sum(road.delay) FILTER (road.moment >= stoppage.moment), 0) AS BIGINT) AS minutes_after
FROM (SELECT DISTINCT place, moment FROM subway_rows WHERE place IS NOT NULL AND moment IS NOT NULL AND delay >= 10) AS stoppage
LEFT JOIN road_rows AS road
    ON road.place = stoppage.place
   AND road.moment >= stoppage.moment - INTERVAL 60 MINUTE
   AND road.moment <= stoppage.moment + INTERVAL 59 MINUTE
GROUP BY stoppage.place
