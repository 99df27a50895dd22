-- uses: analytical_base
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY network_id) AS n, 6 * n // 10 AS train_rows FROM analytical_base)
SELECT network_id, time_step, if(time_step < train_rows, 'train', 'test') AS split_name,
    if(time_step < train_rows, time_step, time_step - train_rows) AS step
FROM sized WHERE n - train_rows >= 10
