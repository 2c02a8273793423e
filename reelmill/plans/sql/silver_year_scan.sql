SELECT 'all' AS scope, count(*) AS n_rows FROM clean_ratings
UNION ALL SELECT '2018', count(*) FROM clean_ratings WHERE epoch_s BETWEEN 1514764800 AND 1546300799
