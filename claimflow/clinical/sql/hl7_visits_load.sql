SELECT file_id, facility, control_id, patient_id, event_type, event_time, pv1[2][1] AS patient_class,
       pv1[3][1] AS ward, pv1[3][2] AS room, pv1[3][3] AS bed, pv1[4][1] AS admission_type, pv1[6][1] AS doctor_id
FROM ${kept_messages}
