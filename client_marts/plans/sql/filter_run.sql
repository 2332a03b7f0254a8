-- Score rows of sample 1 and model 2.
SELECT * FROM scores WHERE sample_id = 1 AND model_id = 2
