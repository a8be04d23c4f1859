-- The Markdown document of each folder.
-- Uses: summary_lines, folder_owners
WITH marks (style, front, back) AS (
    VALUES ('title', '**', '**'), ('heading', '**', '**'), ('blank', '', ''), ('label', '', ''),
           ('item', '- ', ''), ('detail', '  - ', ''), ('notice', '  - *', '*')
)
SELECT folder, request_id, count(*) AS line_count,
       string_agg(front || text || back, chr(10) ORDER BY line_no) AS document
FROM folder_owners
JOIN summary_lines USING (request_id)
JOIN marks USING (style)
GROUP BY folder, request_id
