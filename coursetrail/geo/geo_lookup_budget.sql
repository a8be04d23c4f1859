-- Addresses per month: all, new, and seen so far.
WITH seen AS (
    SELECT DISTINCT remote_ip, date_trunc('month', timestamp)::DATE AS month
    FROM web_logs
    WHERE timestamp IS NOT NULL AND remote_ip <> ''
), months AS (
    SELECT month, count(*) AS addresses,
           (SELECT count(DISTINCT remote_ip) FROM seen e WHERE e.month < s.month) AS known,
           (SELECT count(DISTINCT remote_ip) FROM seen e WHERE e.month <= s.month) AS cache_size
    FROM seen s
    GROUP BY month
)
SELECT month, addresses, cache_size - known AS new_addresses, cache_size,
       new_addresses / 50000 AS allowance_share
FROM months
