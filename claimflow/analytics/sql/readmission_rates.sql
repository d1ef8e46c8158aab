WITH stays AS ${hospital_stays},
closed AS (
    SELECT stays.stay_id, stays.facility, stays.discharged_at, stays.nights, count(later.stay_id) > 0 AS came_back,
           bool_or(later.facility <> stays.facility) AS went_elsewhere
    FROM stays
    LEFT JOIN stays AS later
        ON later.patient_id = stays.patient_id AND later.stay_id <> stays.stay_id
       AND later.admitted_at > stays.discharged_at AND later.admitted_at <= stays.discharged_at + INTERVAL 720 HOUR
    WHERE stays.discharged_at IS NOT NULL
    GROUP BY ALL
)
SELECT facility, year(discharged_at)::INTEGER AS discharge_year, count(*) AS discharges,
       count(*) FILTER (came_back) AS readmitted, count(*) FILTER (went_elsewhere) AS readmitted_elsewhere,
       readmitted / discharges AS readmission_rate, avg(nights) AS avg_nights
FROM closed
GROUP BY 1, 2
