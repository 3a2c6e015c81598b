-- Identifier columns of each feed's rows, as given.
places AS (
    SELECT 'confirmed' AS feed, province_state, country_region, lat, long FROM feed_confirmed
    UNION ALL SELECT 'deaths', province_state, country_region, lat, long FROM feed_deaths
    UNION ALL SELECT 'recovered', province_state, country_region, lat, long FROM feed_recovered
)
