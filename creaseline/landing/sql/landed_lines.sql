-- The non-empty lines of every dropped file, cut into cells. The header has row_index -1.
WITH files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''] AS lines
    FROM landing_files
)
SELECT file_id, file_name, arrived_at, row_index,
    [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM (SELECT file_id, file_name, arrived_at, unnest(lines) AS line,
    generate_subscripts(lines, 1) - 2 AS row_index FROM files)
