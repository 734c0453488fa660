WITH files AS (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS crawl_folder, parse_filename(file_path) AS name, content
    FROM landed_files
), landed AS (
    SELECT crawl_folder, name[6:9]::INT AS page_no FROM files WHERE regexp_full_match(name, 'page_\d{4}\.json')
), lines AS (
    SELECT crawl_folder, unnest(string_split(content, chr(10))) AS line FROM files WHERE name = 'failed_pages.txt'
), logged AS (
    SELECT DISTINCT crawl_folder, regexp_extract(line, '\d+')::INT AS page_no
    FROM lines WHERE regexp_full_match(line, '[\s\v]*\d{1,4}[\s\v]*')
), expected AS (
    SELECT crawl_folder, unnest(generate_series(1, max(page_no)))::INT AS page_no
    FROM (FROM landed UNION ALL FROM logged) GROUP BY crawl_folder
)
SELECT crawl_folder, page_no, logged.page_no IS NOT NULL AS was_logged
FROM (FROM expected EXCEPT FROM landed) LEFT JOIN logged USING (crawl_folder, page_no)
