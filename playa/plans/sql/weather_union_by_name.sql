SELECT obs_time,
       if(isnan(tavg), NULL, tavg) AS tavg,
       if(isnan(tmin), NULL, tmin) AS tmin,
       if(isnan(tmax), NULL, tmax) AS tmax,
       if(isnan(prcp), NULL, prcp) AS prcp,
       if(isnan(snow), NULL, snow) AS snow,
       if(isnan(wdir), NULL, wdir) AS wdir,
       if(isnan(wspd), NULL, wspd) AS wspd,
       if(isnan(wpgt), NULL, wpgt) AS wpgt,
       if(isnan(pres), NULL, pres) AS pres,
       if(isnan(tsun), NULL, tsun) AS tsun,
       county_name, station_id, fetched_at, units
FROM (
    SELECT *, 'imperial' AS units FROM county_weather
    UNION ALL BY NAME
    SELECT *, 'metric' AS units FROM station_days
)
