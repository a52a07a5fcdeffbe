-- pitching_data after two loads of the distinct pitches, the first as of 2024-07-08, without ids.
WITH once AS (SELECT DISTINCT * FROM pitches)
SELECT pitch_id,
       CASE WHEN epoch_us(loaded_at) < epoch_us(DATE '2024-07-08') THEN 1 ELSE 2 END AS first_load,
       complete.* EXCLUDE (pitch_id)
FROM (WITH pitches AS (SELECT * FROM once) SELECT * FROM {{complete_measures}}) AS complete
JOIN once USING (pitch_id)
