-- The tariffs, numbered.
SELECT row_number() OVER (ORDER BY pricing_model_id) AS pricing_model_sk, * FROM pricing_models
