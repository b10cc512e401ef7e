-- Population z-scores of the four features.
WITH used AS (SELECT * FROM feature_rows WHERE incident_rate IS NOT NULL AND NOT isnan(incident_rate) AND assault_rate IS NOT NULL AND NOT isnan(assault_rate) AND urban_share IS NOT NULL AND NOT isnan(urban_share) AND theft_rate IS NOT NULL AND NOT isnan(theft_rate)),
st AS (SELECT avg(incident_rate) AS m0, stddev_pop(incident_rate) AS s0, avg(assault_rate) AS m1, stddev_pop(assault_rate) AS s1, avg(urban_share) AS m2, stddev_pop(urban_share) AS s2, avg(theft_rate) AS m3, stddev_pop(theft_rate) AS s3 FROM used),
z AS (SELECT u.row_id, u.label, [CASE WHEN s.s0 = 0 THEN 0.0 ELSE (u.incident_rate - s.m0) / s.s0 END, CASE WHEN s.s1 = 0 THEN 0.0 ELSE (u.assault_rate - s.m1) / s.s1 END, CASE WHEN s.s2 = 0 THEN 0.0 ELSE (u.urban_share - s.m2) / s.s2 END, CASE WHEN s.s3 = 0 THEN 0.0 ELSE (u.theft_rate - s.m3) / s.s3 END] AS features FROM used u, st s)
SELECT * FROM z
