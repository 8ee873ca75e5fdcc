-- Every row of the station feed in silver's names and units, with the times that rank its fetches.
SELECT station_id,
       obs_time::DATE AS date,
       if(isnan(tavg), NULL, tavg) * 9 / 5 + 32 AS temperature_average,
       if(isnan(tmin), NULL, tmin) * 9 / 5 + 32 AS temperature_min,
       if(isnan(tmax), NULL, tmax) * 9 / 5 + 32 AS temperature_max,
       if(isnan(prcp), NULL, prcp) / 25.4 AS precipitation,
       wdir::DOUBLE AS wind_direction,
       if(isnan(wspd), NULL, wspd) * 0.621371 AS wind_speed,
       if(isnan(wpgt), NULL, wpgt) * 0.621371 AS peak_wind_gust,
       if(isnan(pres), NULL, pres) AS pressure,
       tsun::DOUBLE AS daily_sun_minutes,
       fetched_at,
       obs_time
FROM station_days
