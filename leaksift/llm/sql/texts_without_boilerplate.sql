WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, E' \t\r\f' || chr(11)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
boilerplate AS (SELECT bare FROM lines WHERE bare != '' GROUP BY bare HAVING count(DISTINCT source) >= 10),
marked AS (SELECT *, bare IN (FROM boilerplate) AS goes FROM lines)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''), NULL) AS text,
       count(line) AS n_lines,
       count(*) FILTER (goes) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
