-- Distinct valid product rows.
WITH l AS (
  SELECT source_file, line_no, raw_line,
         CASE WHEN suffix(raw_line, chr(13)) THEN left(raw_line, length(raw_line) - 1) ELSE raw_line END AS line
  FROM product_file_lines
), p AS (
  SELECT *, string_split(line, ',') AS parts FROM l
), t AS (
  SELECT source_file, line_no, raw_line, len(parts) AS nf,
         nullif(parts[1], '') AS t_product_key,
         nullif(parts[2], '') AS t_product_id,
         nullif(parts[3], '') AS t_product_name,
         nullif(parts[4], '') AS t_description
  FROM p
), r AS (
  SELECT *,
         CASE WHEN t_product_key IS NULL THEN NULL WHEN length(t_product_key) > 10 THEN 'width' WHEN NOT regexp_full_match(t_product_key, '-?[0-9]+') OR TRY_CAST(t_product_key AS BIGINT) IS NULL THEN 'type' END AS r_product_key,
         CASE WHEN t_product_id IS NULL THEN NULL WHEN length(t_product_id) > 30 THEN 'width' END AS r_product_id,
         CASE WHEN t_product_name IS NULL THEN NULL WHEN length(t_product_name) > 30 THEN 'width' END AS r_product_name,
         CASE WHEN t_description IS NULL THEN NULL WHEN length(t_description) > 30 THEN 'width' END AS r_description
  FROM t
), judged AS (
  SELECT source_file, line_no, raw_line,
         CASE WHEN nf <> 4 THEN 'field count' ELSE CASE WHEN r_product_key IS NOT NULL THEN r_product_key WHEN r_product_id IS NOT NULL THEN r_product_id WHEN r_product_name IS NOT NULL THEN r_product_name WHEN r_description IS NOT NULL THEN r_description END END AS reason,
         CASE WHEN nf <> 4 THEN NULL ELSE CASE WHEN r_product_key IS NOT NULL THEN 'product_key' WHEN r_product_id IS NOT NULL THEN 'product_id' WHEN r_product_name IS NOT NULL THEN 'product_name' WHEN r_description IS NOT NULL THEN 'description' END END AS field,
         TRY_CAST(t_product_key AS BIGINT) AS product_key,
         t_product_id AS product_id,
         t_product_name AS product_name,
         t_description AS description
  FROM r
)
SELECT DISTINCT product_key, product_id, product_name, description FROM judged WHERE reason IS NULL
