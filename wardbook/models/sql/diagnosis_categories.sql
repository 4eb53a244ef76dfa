-- The nine clinical categories and the texts that reports show for them.
SELECT * FROM (
    VALUES
        ('Circulatory', '390-459, 785',
            'Diseases of the circulatory system: heart disease, hypertension, vascular disorders', 1),
        ('Respiratory', '460-519, 786',
            'Diseases of the respiratory system: pneumonia, COPD, asthma, respiratory failure', 2),
        ('Digestive', '520-579, 787',
            'Diseases of the digestive system: gastritis, ulcers, liver disease, GI bleeding', 3),
        ('Diabetes', '250.xx',
            'Diabetes mellitus and its complications (all subcategories)', 4),
        ('Injury', '800-999',
            'Injuries and poisonings: fractures, wounds, complications of medical care', 5),
        ('Musculoskeletal', '710-739',
            'Diseases of the musculoskeletal system: arthritis, back disorders, joint disease', 6),
        ('Genitourinary', '580-629, 788',
            'Diseases of the genitourinary system: kidney disease, UTI, urinary tract disorders', 7),
        ('Neoplasms', '140-239',
            'Neoplasms (cancers): malignant, benign, and uncertain-behavior tumors', 8),
        ('Other', 'V-codes, E-codes, unclassified',
            'Supplementary classifications, external causes, and unclassified diagnoses', 9)
) AS categories (category_name, icd9_range, clinical_description, display_order)
