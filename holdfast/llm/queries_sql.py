"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Assumes unique document ids."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
windows AS (
    SELECT *, line || chr(10) || lead(line) OVER doc || chr(10) || lead(line, 2) OVER doc AS passage
    FROM lines WINDOW doc AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT *, coalesce(regexp_matches(passage, '[^\s\v]'), false)
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (doc ROWS 2 PRECEDING) AS gone,
        bool_or(is_repeat) OVER (doc ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS follows_gone
    FROM repeats WINDOW doc AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), any_value(text[:0])) AS text,
    count(place) AS n_lines, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND follows_gone IS NOT true) AS n_spans
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
