SELECT facility, ward, admitted_at::DATE + night::INTEGER AS census_date, count(*) AS occupied_beds,
       count(*) FILTER (night = 0) AS first_nights
FROM (SELECT *, unnest(range(nights)) AS night FROM ${hospital_stays})
GROUP BY ALL
