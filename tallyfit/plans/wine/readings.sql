-- One row per sample and measure; a missing reading is null.
SELECT sample_id, quality, measure_name, @finite(reading) AS x
FROM wine_samples UNPIVOT INCLUDE NULLS (reading FOR measure_name IN (
    fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
    total_sulfur_dioxide, density, ph, sulphates, alcohol))
