-- Pieces of each advert's model name and description.
SELECT advert_id, substr(car_model, strpos(car_model, ' ') + 1) AS model_variant,
       [CAST(i AS INTEGER) FOR i IN range(length(description))
        IF substr(description, i + 1, 3) = 'sea'] AS sea_offsets,
       [CAST(i AS INTEGER) FOR i IN range(length(description))
        IF substr(description, i + 1, 2) = '!!'] AS bang_offsets,
       replace(description, 'used', 'pre-owned') AS replaced_text,
       string_split(description, ' ') AS word_list,
       replace(description, ' ', ',') AS joined_text
FROM (SELECT DISTINCT * FROM car_adverts)
