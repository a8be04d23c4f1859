-- The addresses in the log.
SELECT DISTINCT remote_ip AS ip FROM web_logs WHERE remote_ip <> ''
