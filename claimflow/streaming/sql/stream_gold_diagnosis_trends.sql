SELECT * FROM ${gold_diagnosis_trends}
