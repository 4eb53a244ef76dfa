-- The typed rows that the CSV extract loads.
SELECT file_name, line_no,
    try_cast(trim(cell[1], ' ') AS BIGINT) AS encounter_id,
    try_cast(trim(cell[2], ' ') AS BIGINT) AS patient_nbr,
    cell[3] AS race,
    cell[4] AS gender,
    cell[5] AS age,
    cell[6] AS weight,
    try_cast(trim(cell[7], ' ') AS INT) AS admission_type_id,
    try_cast(trim(cell[8], ' ') AS INT) AS discharge_disposition_id,
    try_cast(trim(cell[9], ' ') AS INT) AS admission_source_id,
    try_cast(trim(cell[10], ' ') AS INT) AS time_in_hospital,
    cell[11] AS payer_code,
    cell[12] AS medical_specialty,
    try_cast(trim(cell[13], ' ') AS INT) AS num_lab_procedures,
    try_cast(trim(cell[14], ' ') AS INT) AS num_procedures,
    try_cast(trim(cell[15], ' ') AS INT) AS num_medications,
    try_cast(trim(cell[16], ' ') AS INT) AS number_outpatient,
    try_cast(trim(cell[17], ' ') AS INT) AS number_emergency,
    try_cast(trim(cell[18], ' ') AS INT) AS number_inpatient,
    cell[19] AS diag_1,
    cell[20] AS diag_2,
    cell[21] AS diag_3,
    try_cast(trim(cell[22], ' ') AS INT) AS number_diagnoses,
    cell[23] AS max_glu_serum,
    cell[24] AS a1cresult,
    cell[25] AS metformin,
    cell[26] AS repaglinide,
    cell[27] AS nateglinide,
    cell[28] AS chlorpropamide,
    cell[29] AS glimepiride,
    cell[30] AS acetohexamide,
    cell[31] AS glipizide,
    cell[32] AS glyburide,
    cell[33] AS tolbutamide,
    cell[34] AS pioglitazone,
    cell[35] AS rosiglitazone,
    cell[36] AS acarbose,
    cell[37] AS miglitol,
    cell[38] AS troglitazone,
    cell[39] AS tolazamide,
    cell[40] AS examide,
    cell[41] AS citoglipton,
    cell[42] AS insulin,
    cell[43] AS glyburide_metformin,
    cell[44] AS glipizide_metformin,
    cell[45] AS glimepiride_pioglitazone,
    cell[46] AS metformin_rosiglitazone,
    cell[47] AS metformin_pioglitazone,
    cell[48] AS med_change,
    cell[49] AS diabetesmed,
    cell[50] AS readmitted
FROM @extract_lines
WHERE NOT skipped AND reason IS NULL
