-- One row per readable message, re-sent ones too.
WITH firsts AS (
    SELECT file_id,
           first(parts ORDER BY segment_no) FILTER (segment_type = 'MSH') AS msh,
           first(parts ORDER BY segment_no) FILTER (segment_type = 'EVN') AS evn,
           first(parts ORDER BY segment_no) FILTER (segment_type = 'PID') AS pid,
           first(parts ORDER BY segment_no) FILTER (segment_type = 'PV1') AS pv1
    FROM ${decoded_segments}
    GROUP BY file_id
)
SELECT file_id, msh[4][1] AS facility, msh[10][1] AS control_id, pid[3][1] AS patient_id, msh[9][2] AS event_type,
       try_strptime(
           list_filter(
               [evn[2][1], msh[7][1]],
               lambda text: strftime(try_strptime(text, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = text
           )[1],
           '%Y%m%d%H%M%S'
       ) AS event_time,
       pid, pv1
FROM firsts
