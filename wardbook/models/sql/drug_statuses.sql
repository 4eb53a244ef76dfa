-- Each raw row once per drug, with all its other columns.
SELECT *, replace(drug_column, '_', '-') AS medication_name
FROM (SELECT * FROM @diabetic_data)
UNPIVOT INCLUDE NULLS (
    dose_status FOR drug_column IN (
        metformin, repaglinide, nateglinide, chlorpropamide, glimepiride, acetohexamide, glipizide,
        glyburide, tolbutamide, pioglitazone, rosiglitazone, acarbose, miglitol, troglitazone,
        tolazamide, examide, citoglipton, insulin, glyburide_metformin, glipizide_metformin,
        glimepiride_pioglitazone, metformin_rosiglitazone, metformin_pioglitazone))
