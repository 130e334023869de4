SELECT low, high, format('({}, {}]', low, high) AS age_bins
FROM (VALUES (0, 20), (20, 40), (40, 60), (60, 80), (80, 100), (100, 130)) t(low, high)
