-- Every line of the CSV extract with its cells, and why it is skipped or rejected.
WITH quoted AS (
    SELECT *,
        line_no = 1 OR regexp_full_match(line_text, ' *') AS skipped,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))+') AS well_quoted,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM encounter_csv
), unquoted AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts FROM quoted
), cells AS (
    SELECT *,
        [if(list_contains(['', '?', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], t), NULL, t) FOR t IN texts] AS cell
    FROM unquoted
), integer_columns (place, name, bits) AS (
    VALUES
        (1, 'encounter_id', 63),
        (2, 'patient_nbr', 63),
        (7, 'admission_type_id', 31),
        (8, 'discharge_disposition_id', 31),
        (9, 'admission_source_id', 31),
        (10, 'time_in_hospital', 31),
        (13, 'num_lab_procedures', 31),
        (14, 'num_procedures', 31),
        (15, 'num_medications', 31),
        (16, 'number_outpatient', 31),
        (17, 'number_emergency', 31),
        (18, 'number_inpatient', 31),
        (22, 'number_diagnoses', 31)
), bad AS (
    SELECT file_name, line_no, arg_min(name, place) AS bad_column
    FROM cells, integer_columns
    WHERE cell[place] IS NOT NULL AND NOT (
        regexp_full_match(cell[place], ' *[+-]?[0-9]+ *')
        AND coalesce(try_cast(trim(cell[place], ' ') AS HUGEINT) BETWEEN -(1::HUGEINT << bits)
            AND (1::HUGEINT << bits) - 1, false))
    GROUP BY ALL
)
SELECT file_name, line_no, line_text, skipped, cell,
    CASE WHEN skipped THEN NULL
        WHEN NOT well_quoted THEN 'broken_quoting'
        WHEN len(fields) > 50 THEN 'too_many_fields'
        WHEN bad.bad_column IS NOT NULL THEN 'bad_integer' END AS reason,
    if(reason = 'bad_integer', bad.bad_column, NULL) AS bad_column
FROM cells LEFT JOIN bad USING (file_name, line_no)
