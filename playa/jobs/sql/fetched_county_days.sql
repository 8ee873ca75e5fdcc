-- Every row of the county feed under silver's names, with the times that rank its fetches.
SELECT obs_time::DATE AS date,
       if(isnan(tavg), NULL, tavg) AS temperature_average,
       if(isnan(tmin), NULL, tmin) AS temperature_min,
       if(isnan(tmax), NULL, tmax) AS temperature_max,
       if(isnan(prcp), NULL, prcp) AS precipitation,
       if(isnan(snow), NULL, snow) AS snow,
       if(isnan(wdir), NULL, wdir) AS wind_direction,
       if(isnan(wspd), NULL, wspd) AS wind_speed,
       if(isnan(wpgt), NULL, wpgt) AS peak_wind_gust,
       if(isnan(pres), NULL, pres) AS pressure,
       if(isnan(tsun), NULL, tsun) AS daily_sun_minutes,
       county_name,
       date_trunc('week', obs_time::DATE - 1)::DATE + 1 AS map_date,
       year(obs_time)::INTEGER AS year,
       fetched_at,
       obs_time
FROM county_weather
