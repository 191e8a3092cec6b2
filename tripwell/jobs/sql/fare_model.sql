-- Two simple regressions in a row: minutes are first cleared of what distance explains.
WITH usable AS (
    SELECT category, file_month, miles, fare, date_diff('microsecond', pickup_at, dropoff_at) / 6e7 AS mins
    FROM all_trips
    WHERE ratecodeid = 1 AND miles > 0 AND miles <= 100 AND fare > 0 AND fare <= 500
      AND mins BETWEEN 1 AND 180
),
cleared AS (
    SELECT *, mins - regr_slope(mins, miles) OVER (PARTITION BY category, file_month) * miles AS extra_mins
    FROM usable
),
timed AS (
    SELECT *, regr_slope(fare, if(isfinite(extra_mins), extra_mins, NULL))
                  OVER (PARTITION BY category, file_month) AS minute_rate
    FROM cleared
),
fits AS (
    SELECT category, file_month, count(*) AS trips,
           count(*) >= 20 AND var_pop(miles) > 0
               AND var_pop(if(isfinite(extra_mins), extra_mins, NULL)) > 1e-12 * var_pop(mins) AS is_unique,
           any_value(minute_rate) AS by_minute, regr_intercept(rest, miles) AS base,
           regr_slope(rest, miles) AS by_mile,
           var_pop(rest) - regr_slope(rest, miles) * covar_pop(rest, miles) AS unexplained
    FROM (SELECT *, if(isfinite(minute_rate), fare - minute_rate * mins, NULL) AS rest FROM timed)
    GROUP BY category, file_month
)
SELECT category, file_month, trips, if(is_unique, base, NULL) AS base_fare,
       if(is_unique, by_mile, NULL) AS per_mile, if(is_unique, by_minute, NULL) AS per_minute,
       if(is_unique, sqrt(greatest(unexplained, 0)), NULL) AS rmse
FROM fits
